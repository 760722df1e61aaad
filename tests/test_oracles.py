"""Every query with a SQL statement of its result, checked against DuckDB."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from trendlab.plans import features, prices, sql, udf


def test_sort_by_date_order(spark, tables):
    assert_same(prices.sort_by_date(spark, tables), duck(tables, prices.SORT_BY_DATE_SQL), ordered=True)
