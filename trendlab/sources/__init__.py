"""Readers and writers: tables, curated prices, CSV price files."""
