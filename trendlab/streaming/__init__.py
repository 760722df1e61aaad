"""Structured Streaming jobs: curated prices, validated price files and features
kept current as files land."""
