"""Logistic fits of many runs over one table, without a row for each run that trains on it.

A training row of a walk-forward backtest belongs to every later year, so the copies of a row outnumber the rows.  Here tasks
take the sums of a Newton step straight from the rows: they order a batch by day, and a run's rows are a stretch of
it.  A task hands on some fifty numbers per run, which Spark adds up; the state between steps is ten numbers per run.
A row's labels for all boundaries of its symbol reach the tasks as the bits of a few integers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trendlab.operators.keyed_models import _next_step

SHORT = ("slp2", "slp3")
LONG = {True: tuple(f"a{k}" for k in range(4, 10)), False: tuple(f"c{k}" for k in range(4, 10))}
SIZE = 9  # the intercept and eight slopes
UPPER = np.triu_indices(SIZE)
N_SUMS = 1 + SIZE + len(UPPER[0])
ROWS = 4096  # a part of a batch that stays in the processor's cache
BITS = 62  # labels that one integer holds


def newton_sums(x: np.ndarray, up: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of log-loss, gradient and upper Hessian at coefficients ``b`` over the columns of ``x``, whose first row is ones."""
    eta = b @ x
    small = np.exp(-np.abs(eta))
    p = np.where(eta >= 0, 1.0, small) / (1.0 + small)
    loss = np.maximum(eta, 0.0).sum() + np.log(1.0 + small).sum() - eta @ up
    return np.r_[loss, x @ (p - up), ((x * (p * (1.0 - p))) @ x.T)[UPPER]]


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy(zero_copy_only=False)


def _kind(run: Row) -> tuple[bool, bool]:
    """Which features a run takes: anchored or conventional slopes, narrowed to 32 bits or not."""
    return run["anchor"] is not None, bool(run["float32"])


def label_bits(n_boundaries: int, narrow: bool) -> dict[str, Column]:
    """Columns ``up..`` and ``known..``: one bit for each boundary that the return exceeds, and for each that is not null."""
    p = F.col("pctlead").cast("float").cast("double") if narrow else F.col("pctlead")
    found = {}
    for low in range(0, n_boundaries, BITS):
        held = [(F.get("boundaries", F.lit(i)), F.lit(1 << (i - low)).cast("long")) for i in range(low, min(low + BITS, n_boundaries))]
        none = F.lit(0).cast("long")
        found[f"up{int(narrow)}_{low // BITS}"] = reduce(Column.bitwiseOR, [F.when(p > b, bit).otherwise(none) for b, bit in held])
        found[f"known{low // BITS}"] = reduce(Column.bitwiseOR, [F.when(b.isNotNull(), bit).otherwise(none) for b, bit in held])
    return found


def _batch_sums(batch: pa.RecordBatch, runs: Sequence[tuple[int, Row, np.ndarray]], totals: dict[int, np.ndarray]) -> None:
    """Add a batch's part of every run's sums to ``totals``."""
    day = batch["day"].to_numpy()
    order = np.argsort(day, kind="stable")
    held = {}
    for anchored, narrow in {_kind(run) for _, run, _ in runs}:
        names = ["pctlead", *SHORT, *LONG[anchored]]
        whole = np.all([pc.is_valid(batch[c]).to_numpy(zero_copy_only=False) for c in names], axis=0)[order]
        x = np.stack([_column(batch, c) for c in names])[:, order[whole]].astype("f8")
        x = x.astype("f4").astype("f8") if narrow else x
        rising = (x[0] > 0.0) | np.isnan(x[0])  # Spark takes NaN for the greatest number
        x[0] = 1.0
        bits = {c: batch[c].to_numpy()[order[whole]] for c in batch.schema.names if c.startswith((f"up{int(narrow)}", "known"))}
        held[anchored, narrow] = x, rising, day[order][whole], bits, order[whole]
    for number, run, b in runs:
        x, rising, days, bits, places = held[_kind(run)]
        low, high = np.searchsorted(days, [run["first_day"], run["end_day"]])
        if low >= high:
            continue
        part, use = slice(low, high), None
        if run["threshold"] == "zero":
            up = rising[part]
        else:
            word, bit = divmod(run["place"] - 1, BITS)
            up, use = ((bits[c][part] >> bit & 1).astype(bool) for c in (f"up{int(bool(run['float32']))}_{word}", f"known{word}"))
        x = x[:, part]
        if run["symbols"] is not None:
            chosen = pc.is_in(batch["symbol"], value_set=pa.array(run["symbols"], pa.string())).to_numpy(zero_copy_only=False)[places[part]]
            use = chosen if use is None else use & chosen
        if use is not None and not use.all():
            x, up = x[:, use], up[use]
        if len(up):
            totals[number] = totals.get(number, 0.0) + newton_sums(x, up.astype("f8"), b)


def _task_sums(runs: Sequence[tuple[int, Row, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for low in range(0, len(batch), ROWS):
                _batch_sums(batch.slice(low, ROWS), runs, totals)
        if totals:
            sums = np.array(list(totals.values())).T
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), *map(pa.array, sums)],
                                             names=["number", *[f"s{k}" for k in range(N_SUMS)]])

    return run


def _symmetric(upper: np.ndarray) -> np.ndarray:
    full = np.zeros((SIZE, SIZE))
    full[UPPER] = upper
    return full + np.triu(full, 1).T


class _Fit:
    """A run's place on the way to its minimizer; ``b`` are coefficients of standardized features."""

    def __init__(self, sums: np.ndarray) -> None:
        # at zero coefficients each row has a probability of one half and a weight of one quarter
        moments = 4 * _symmetric(sums[1 + SIZE:])
        self.n = round(moments[0, 0])
        self.n_up = round(self.n / 2 - sums[1])
        mean = moments[0, 1:] / self.n
        square = np.diag(moments)[1:] / self.n
        spread = np.where(square - mean**2 > 1e-12 * square, square - mean**2, 0.0) * self.n / max(self.n - 1, 1)
        scale = np.divide(1.0, np.sqrt(spread), out=np.zeros(SIZE - 1), where=spread > 0)
        self.standard = np.diag(np.r_[1.0, scale])
        self.standard[1:, 0] = -mean * scale
        self.b, self.move = np.zeros(SIZE), np.zeros(SIZE)
        self.least = self.step = np.inf
        self.steps = 0

    def take_step(self, sums: np.ndarray, reg: float) -> None:
        a, b, free = self.standard, self.b, np.r_[0.0, np.full(SIZE - 1, reg)]
        system = (sums[0] / self.n + free @ b**2 / 2, a @ sums[1: 1 + SIZE] / self.n + free * b,
                  a @ _symmetric(sums[1 + SIZE:]) @ a.T / self.n + np.diag(free))
        self.b, self.move, self.least, self.step = _next_step(b, self.move, self.least, system)
        self.steps += 1

    @property
    def coefficients(self) -> np.ndarray:
        """Intercept and coefficients of the features as they are."""
        return self.standard.T @ self.b


def fit_logistic_runs(base: DataFrame, runs: DataFrame, tol: float = 1e-6) -> DataFrame:
    """One exact model per logistic run: ``run_id, intercept, coefficients, n_train, converged``.

    Takes the output of :func:`trendlab.operators.runs.with_boundaries`.  The objective, the steps and the runs without a
    model are those of :func:`trendlab.operators.keyed_models.fit_logistic_keyed`.
    """
    spark = base.sparkSession
    schema = f"run_id {runs.schema['run_id'].dataType.simpleString()}, intercept double, coefficients array<double>, n_train bigint, converged boolean"
    specs = runs.where("model = 'logistic' and (threshold = 'zero' or place is not null)").select(
        "run_id", "threshold", "place", "anchor", "float32", "symbols", "reg_param", "max_iter",
        F.unix_date("train_start").alias("first_day"), F.unix_date("train_end").alias("end_day")).collect()
    specs = {i: run for i, run in enumerate(specs) if set(LONG[_kind(run)[0]]) <= set(base.columns)}
    slopes = [c for c in (*SHORT, *LONG[True], *LONG[False]) if c in base.columns]
    chosen = ["symbol"] if any(run["symbols"] is not None for run in specs.values()) else []
    n_boundaries = max((run["place"] or 0 for run in specs.values()), default=0)
    labels = {name: c for narrow in {_kind(run)[1] for run in specs.values()} for name, c in label_bits(n_boundaries, narrow).items()}
    rows = base.where("pctlead is not null").select(*chosen, F.unix_date("trade_date").alias("day"), "pctlead", *slopes, *[c.alias(name) for name, c in labels.items()])
    names = [f"s{k}" for k in range(N_SUMS)]

    def sums_at(places: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        found = rows.mapInArrow(_task_sums([(i, specs[i], b) for i, b in places.items()]), f"number int, {', '.join(f'{c} double' for c in names)}")
        return {r[0]: np.array(r[1:]) for r in found.groupBy("number").agg(*[F.sum(c) for c in names]).collect()}

    sums = sums_at({i: np.zeros(SIZE) for i in specs}) if specs else {}
    fits = {i: _Fit(s) for i, s in sums.items()}
    fits = {i: fit for i, fit in fits.items() if 0 < fit.n_up < fit.n}
    moving = {i: fit for i, fit in fits.items() if specs[i]["max_iter"] > 0}
    while moving:
        for i, fit in moving.items():
            fit.take_step(sums[i], specs[i]["reg_param"])
        moving = {i: fit for i, fit in moving.items() if fit.step >= tol and fit.steps < specs[i]["max_iter"]}
        sums = sums_at({i: fit.coefficients for i, fit in moving.items()}) if moving else {}
    return spark.createDataFrame([(specs[i]["run_id"], float(c[0]), c[1:].tolist(), fit.n, bool(fit.step < tol))
                                  for i, fit in fits.items() for c in [fit.coefficients]], schema)
