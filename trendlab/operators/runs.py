"""Many backtest runs over one feature table, fitted in the same Spark jobs.

A run is one row of a runs table:

``run_id, model, threshold, train_start, train_end, test_start, test_end,
max_iter, reg_param, trailing_rows, anchor, float32, symbols``

``model`` is ``logistic`` (an up/down classifier) or ``linear`` (predicts the
return).  ``threshold`` picks the label boundary of a logistic run: ``zero``,
``period_mean`` (the symbol's mean return over the run's training period) or
``trailing_mean`` (its mean over ``trailing_rows + 1`` rows as of the last day
before ``train_end``).  ``anchor`` 3 selects the anchored slopes, null the
conventional ones.  ``float32`` narrows returns and features before labelling
and fitting.  ``symbols`` limits the universe; null means every symbol.

How the work is laid out:

* The feature table (return, shared short slopes, anchored and conventional
  long slopes) is computed once and stored.
* Label boundaries are one small row per symbol that holds those of all runs: one
  pass computes every distinct training-period mean, and one blocked window pass per
  distinct trailing length gives every trailing mean.  They join a row before it meets its runs.
* Rows meet runs through an equi-join on the calendar year against a small
  broadcast table of runs and their years, followed by the exact date test, so
  no row is paired with every run.  Only sums leave a task: the row's copies for its runs
  are never shuffled or stored.
* All logistic runs are fitted together by Newton steps, each one pass over the stored feature table
  that makes no copies of its rows (``trendlab.operators.run_fits``), and all
  linear runs in one pass (``trendlab.operators.keyed_models``).
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from trendlab.operators import keyed_models as K
from trendlab.operators.run_fits import fit_logistic_runs
from trendlab.operators.series import over_series
from trendlab.operators.windows import (
    MAVG_KS,
    forward_return_column,
    slope_columns,
    trailing_mean_build,
    with_means,
)
from trendlab.session import materialize, stored

FEATURES = tuple(f"x{j}" for j in range(8))
RUN_REPORT = ("run_id", "symbol", "eff_lo", "eff_np", "eff_pp", "tpc", "tnc", "fpc", "fnc")


def feature_base(closes: DataFrame, keys=("symbol",), order_by="trade_date",
                 block_rows: int | None = None) -> DataFrame:
    """Return, ``slp2``, ``slp3`` and both variants of slopes four to nine, in one window pass."""
    def build(d: DataFrame, w: WindowSpec) -> DataFrame:
        d = with_means(d.withColumn("pctlead", forward_return_column("close", w)), "close", w, MAVG_KS, before=True)
        anchored = slope_columns(MAVG_KS, 3)
        conventional = slope_columns(range(4, 10), None)
        cols = {"slp2": anchored["slp2"], "slp3": anchored["slp3"]}
        cols.update({f"a{k}": anchored[f"slp{k}"] for k in range(4, 10)})
        cols.update({f"c{k}": conventional[f"slp{k}"] for k in range(4, 10)})
        return d.withColumns(cols).drop(*[f"{name}{k}" for name in ("mavg", "before") for k in MAVG_KS])

    return over_series(closes, build, keys, order_by, back=10, ahead=1, block_rows=block_rows)


def _in_universe() -> Column:
    return F.col("symbols").isNull() | F.array_contains(F.col("symbols"), F.col("symbol"))


def rows_for_runs(base: DataFrame, runs: DataFrame, role: str) -> DataFrame:
    """Every base row paired with the runs whose ``role`` period and universe contain it.

    ``role`` is ``train`` or ``test``.  The pairing is an equi-join on the year
    against the runs, one row for each of their years, then the exact half-open date test.
    """
    start, end = F.col(f"{role}_start"), F.col(f"{role}_end")
    years = F.explode(F.sequence(F.year(start), F.year(F.date_sub(end, 1))))
    joined = base.withColumn("_year", F.year("trade_date")).join(
        F.broadcast(runs.where(end > start).withColumn("_year", years)), "_year")
    inside = (F.col("trade_date") >= start) & (F.col("trade_date") < end)
    return joined.where(inside & _in_universe()).drop("_year")


def _boundary_name() -> Column:
    """Names the boundary that a run's labels need; runs with equal names share it."""
    return (F.when(F.col("threshold") == "period_mean", F.concat_ws(" ", F.lit("period"), "train_start", "train_end"))
            .when(F.col("threshold") == "trailing_mean", F.concat_ws(" ", F.lit("trailing"), "trailing_rows", "train_end")))


def _period_means(base: DataFrame, periods: dict[str, tuple]) -> DataFrame:
    """Each symbol's mean return over every period, in a column named after it, from one grouped pass."""
    day = F.col("trade_date")
    return base.groupBy("symbol").agg(*[F.avg(F.when((day >= F.lit(start)) & (day < F.lit(end)), F.col("pctlead"))).alias(name)
                                        for name, (start, end) in periods.items()])


def _trailing_means(base: DataFrame, rows: int, cutoffs: dict[str, object], block_rows: int | None) -> DataFrame:
    """Each symbol's mean return over ``rows`` + 1 rows as of its last day before every cutoff, in a column named after it."""
    trailing = over_series(base.select("symbol", "trade_date", "pctlead"), trailing_mean_build("pctlead", rows, "_avg"),
                           ("symbol",), "trade_date", back=rows, block_rows=block_rows)
    day = F.col("trade_date")
    return trailing.groupBy("symbol").agg(*[F.max_by("_avg", F.when(day < F.lit(end), day)).alias(name) for name, end in cutoffs.items()])


def with_boundaries(base: DataFrame, runs: DataFrame, block_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``base`` with the label boundaries of its symbol, ``boundaries``, and the runs with their ``place`` in them.

    The boundaries are stored, one row per symbol, and reach the rows by a broadcast join.
    """
    named = runs.withColumn("_name", _boundary_name())
    wanted = named.where("_name is not null").select("_name", "threshold", "train_start", "train_end", "trailing_rows").collect()
    periods = {r["_name"]: (r["train_start"], r["train_end"]) for r in wanted if r["threshold"] == "period_mean"}
    trailing: dict[int, dict] = {}
    for r in wanted:
        if r["threshold"] == "trailing_mean":
            trailing.setdefault(int(r["trailing_rows"]), {})[r["_name"]] = r["train_end"]
    tables = [_period_means(base, periods)] if periods else []
    tables += [_trailing_means(base, rows, cutoffs, block_rows) for rows, cutoffs in sorted(trailing.items())]
    if not tables:
        return base.withColumn("boundaries", F.array().cast("array<double>")), runs.withColumn("place", F.lit(None).cast("int"))
    found = tables[0]
    for table in tables[1:]:
        found = found.join(table, "symbol")
    names = found.columns[1:]
    means = stored(found.select("symbol", F.array(*[F.col(f"`{n}`") for n in names]).alias("boundaries")), "label-boundaries")
    place = F.array_position(F.array(*map(F.lit, names)), F.col("_name")).cast("int")
    unknown = F.array(*[F.lit(None).cast("double")] * len(names))
    held = base.join(F.broadcast(means), "symbol", "left").withColumn("boundaries", F.coalesce("boundaries", unknown))
    return held, named.withColumn("place", place).drop("_name")


def _feature_exprs(held: Sequence[str]) -> list[Column]:
    """The eight features of a run: anchored or conventional slopes, narrowed if asked; null where ``held`` lacks the variant."""
    cols = [F.col("slp2"), F.col("slp3")]
    for k in range(4, 10):
        anchored, conventional = (F.col(c) if c in held else F.lit(None).cast("double") for c in (f"a{k}", f"c{k}"))
        cols.append(F.when(F.col("anchor").isNotNull(), anchored).otherwise(conventional))
    narrow = F.coalesce(F.col("float32"), F.lit(False))
    return [F.when(narrow, c.cast("float").cast("double")).otherwise(c).alias(f"x{j}") for j, c in enumerate(cols)]


def labeled_run_rows(base: DataFrame, runs: DataFrame, role: str) -> DataFrame:
    """Rows of each run with its features ``x0..x7`` and its label, from the output of :func:`with_boundaries`.

    Logistic runs label ``p > boundary`` with ``p`` the (possibly narrowed)
    return; linear runs use ``p`` itself as the target.
    """
    rows = rows_for_runs(base, runs, role)
    narrow = F.coalesce(F.col("float32"), F.lit(False))
    p = F.when(narrow, F.col("pctlead").cast("float").cast("double")).otherwise(F.col("pctlead"))
    boundary = F.when(F.col("threshold") == "zero", F.lit(0.0)).otherwise(F.get("boundaries", F.col("place") - 1))
    label = F.when(F.col("model") == "linear", p).otherwise((p > boundary).cast("double"))
    return rows.select("run_id", "symbol", "trade_date", "model", "reg_param", "max_iter", "pctlead",
                       *_feature_exprs(base.columns), label.alias("label"))


def fit_runs(base: DataFrame, runs: DataFrame) -> DataFrame:
    """One model per run, from the output of :func:`with_boundaries`: (run_id, model, intercept, coefficients, n_train, converged)."""
    logistic = fit_logistic_runs(base, runs)
    linear = K.fit_linear_keyed(labeled_run_rows(base, runs.where("model = 'linear'"), "train"), ["run_id"], FEATURES,
                                "label", reg="reg_param")
    return (logistic.withColumn("model", F.lit("logistic"))
            .unionByName(linear.withColumns({"model": F.lit("linear"), "converged": F.lit(True)})))


def score_runs(test_rows: DataFrame, models: DataFrame) -> DataFrame:
    """Test rows of every run scored by that run's model; margin and prediction appended."""
    rows = test_rows
    for c in FEATURES:
        rows = rows.where(F.col(c).isNotNull())
    scored = rows.join(F.broadcast(models.select("run_id", "intercept", "coefficients")), "run_id")
    scored = scored.withColumn("margin", K.margin_expr(FEATURES))
    pred = F.when(F.col("model") == "logistic", (F.col("margin") > 0).cast("double")).otherwise(F.col("margin"))
    return scored.withColumn("prediction", pred).drop("intercept", "coefficients")


def run_report(scored: DataFrame, keys: Sequence[str] = ("run_id", "symbol")) -> DataFrame:
    """Report per run and symbol; a logistic run is judged as a classifier, a linear one as a regressor."""
    pred, r = F.col("prediction"), F.col("pctlead")
    logistic = F.col("model") == "logistic"
    up = F.when(logistic, pred == 1.0).otherwise(pred > 0)
    down = F.when(logistic, pred == 0.0).otherwise(pred < 0)
    return scored.groupBy(*keys).agg(
        F.sum(r).alias("eff_lo"),
        (-F.sum(F.when(down, r))).alias("eff_np"),
        F.sum(F.when(up, r)).alias("eff_pp"),
        F.count_if(up & (r > 0)).cast("bigint").alias("tpc"),
        F.count_if(down & (r < 0)).cast("bigint").alias("tnc"),
        F.count_if(up & (r < 0)).cast("bigint").alias("fpc"),
        F.count_if(down & (r > 0)).cast("bigint").alias("fnc"),
    )


def scored_runs(base: DataFrame, runs: DataFrame, block_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit every run and score its test rows; returns (models, scored rows).

    ``base`` is the stored output of :func:`feature_base`.
    """
    base, runs = with_boundaries(base, runs, block_rows)
    models = materialize(fit_runs(base, runs))
    unfinished = models.where("not converged").count()
    if unfinished:
        warnings.warn(f"{unfinished} runs reached their number of steps before their fits converged")
    return models, score_runs(labeled_run_rows(base, runs, "test"), models)


def backtest_runs(base: DataFrame, runs: DataFrame, block_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit, score and report every run; returns (models, report per run and symbol)."""
    models, scored = scored_runs(base, runs, block_rows)
    return models, run_report(scored).select(*RUN_REPORT)
