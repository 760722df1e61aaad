"""Backtest report jobs driven by a fixed slope-sign rule.

The rule needs no model: a day is called up when its short slope ``slp2`` is
positive.  As a classifier the call is 1.0 or 0.0; as a regressor the slope
itself is the predicted return.  These jobs exercise every report metric on
real series, and their numbers can be stated exactly in SQL.

Scored rows are the feature rows of the test year with a slope, standing in
for the rows a model can score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.operators import backtest as B
from trendlab.operators.aggregates import in_period
from trendlab.plans.common import ANCHORED_FEATURES_CTES, TEST_PERIOD, feature_table

KINDS = ("classifier", "regressor")


def rule_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-year feature rows with a short slope."""
    f = feature_table(spark, tables_dir)
    return f.where(in_period("trade_date", *TEST_PERIOD) & F.col("slp2").isNotNull())


def _with_kinds(scored: DataFrame) -> DataFrame:
    """Each scored row once per kind, with that kind's rule prediction."""
    kinds = F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind")
    out = scored.select("*", kinds)
    pred = F.when(F.col("kind") == "classifier", B.slope_rule("slp2", "classifier")).otherwise(
        B.slope_rule("slp2", "regressor"))
    return out.withColumn("prediction", pred)


def long_only_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of test-year returns per symbol."""
    return B.long_only(rule_scored(spark, tables_dir))


def down_call_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minus the sum of returns on days the rule called down."""
    scored = rule_scored(spark, tables_dir).withColumn("prediction", B.slope_rule("slp2"))
    return B.down_return(scored, "classifier")


def up_call_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of returns on days the rule called up."""
    scored = rule_scored(spark, tables_dir).withColumn("prediction", B.slope_rule("slp2"))
    return B.up_return(scored, "classifier")


def _report_by_kind(scored: DataFrame, metrics: list[str]) -> DataFrame:
    """Report metrics per (symbol, kind), each kind with its own meaning of up and down."""
    by_kind = _with_kinds(scored)
    pred = F.col("prediction")
    up = F.when(F.col("kind") == "classifier", pred == 1.0).otherwise(pred > 0)
    down = F.when(F.col("kind") == "classifier", pred == 0.0).otherwise(pred < 0)
    r = F.col("pctlead")
    aggs = {
        "eff_lo": F.sum(r),
        "eff_np": -F.sum(F.when(down, r)),
        "eff_pp": F.sum(F.when(up, r)),
        "tpc": F.count_if(up & (r > 0)).cast("bigint"),
        "tnc": F.count_if(down & (r < 0)).cast("bigint"),
        "fpc": F.count_if(up & (r < 0)).cast("bigint"),
        "fnc": F.count_if(down & (r > 0)).cast("bigint"),
    }
    return by_kind.groupBy("symbol", "kind").agg(*[aggs[m].alias(m) for m in metrics])


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false up and down calls per symbol and kind, judged by the return's sign."""
    return _report_by_kind(rule_scored(spark, tables_dir), ["tpc", "tnc", "fpc", "fnc"])


def rule_backtest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven report metrics per symbol and kind in one pass."""
    return _report_by_kind(rule_scored(spark, tables_dir), list(B.REPORT_COLUMNS))


def row_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily result of following the rule, per kind."""
    by_kind = _with_kinds(rule_scored(spark, tables_dir))
    r, pred = F.col("pctlead"), F.col("prediction")
    up = F.when(F.col("kind") == "classifier", pred == 1.0).otherwise(pred > 0)
    eff = F.when(up, r.cast("float")).when(r.isNotNull(), -r.cast("float"))
    return by_kind.select("symbol", "trade_date", "kind", "pctlead", "prediction", eff.alias("effectiveness"))


_SCORED = f"""WITH {ANCHORED_FEATURES_CTES},
sc AS (SELECT * FROM f WHERE trade_date >= DATE '2016-01-01' AND trade_date < DATE '2017-01-01' AND slp2 IS NOT NULL),
k AS (SELECT symbol, trade_date, pctlead, 'classifier' AS kind,
             CASE WHEN slp2 > 0 THEN 1.0 ELSE 0.0 END AS prediction,
             prediction = 1.0 AS up, prediction = 0.0 AS down FROM sc
      UNION ALL
      SELECT symbol, trade_date, pctlead, 'regressor', slp2, slp2 > 0, slp2 < 0 FROM sc)"""

# DuckDB texts of the rule reports.
LONG_ONLY_RETURN_SQL = f"""{_SCORED}
SELECT symbol, sum(pctlead) AS eff_lo FROM sc GROUP BY symbol"""

DOWN_CALL_RETURN_SQL = f"""{_SCORED}
SELECT symbol, -sum(pctlead) FILTER (WHERE up IS FALSE) AS eff_np FROM k WHERE kind = 'classifier' GROUP BY symbol"""

UP_CALL_RETURN_SQL = f"""{_SCORED}
SELECT symbol, sum(pctlead) FILTER (WHERE up) AS eff_pp FROM k WHERE kind = 'classifier' GROUP BY symbol"""

_COUNTS = """CAST(count(*) FILTER (WHERE up AND pctlead > 0) AS BIGINT) AS tpc,
  CAST(count(*) FILTER (WHERE down AND pctlead < 0) AS BIGINT) AS tnc,
  CAST(count(*) FILTER (WHERE up AND pctlead < 0) AS BIGINT) AS fpc,
  CAST(count(*) FILTER (WHERE down AND pctlead > 0) AS BIGINT) AS fnc"""

CONFUSION_COUNTS_SQL = f"""{_SCORED}
SELECT symbol, kind, {_COUNTS} FROM k GROUP BY symbol, kind"""

RULE_BACKTEST_REPORT_SQL = f"""{_SCORED}
SELECT symbol, kind, sum(pctlead) AS eff_lo, -sum(pctlead) FILTER (WHERE down) AS eff_np,
  sum(pctlead) FILTER (WHERE up) AS eff_pp, {_COUNTS}
FROM k GROUP BY symbol, kind"""

ROW_EFFECTIVENESS_SQL = f"""{_SCORED}
SELECT symbol, trade_date, kind, pctlead, prediction,
  CASE WHEN up THEN CAST(pctlead AS FLOAT) WHEN pctlead IS NOT NULL THEN -CAST(pctlead AS FLOAT) END AS effectiveness
FROM k"""
