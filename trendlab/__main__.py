"""One command for a whole backtest: ``python -m trendlab backtest ...``.

Reads the tables folder, runs the backtest with the given periods and writes
the per-symbol report and the daily detail as Parquet tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from trendlab.plans.backtests import linear_backtest_run, logistic_backtest
from trendlab.sources.tables import write_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="trendlab")
    sub = parser.add_subparsers(dest="command", required=True)
    bt = sub.add_parser("backtest", help="fit on a training period, score a test period, report")
    bt.add_argument("--tables", required=True, help="folder of Parquet tables (daily_prices, ...)")
    bt.add_argument("--out", required=True, help="folder for the report and daily tables")
    bt.add_argument("--model", choices=["logistic", "linear"], default="logistic")
    bt.add_argument("--threshold", choices=["period", "trailing", "zero"], default="period")
    bt.add_argument("--train", nargs=2, default=["1986-01-01", "2016-01-01"], metavar=("START", "END"))
    bt.add_argument("--test", nargs=2, default=["2016-01-01", "2017-01-01"], metavar=("START", "END"))
    bt.add_argument("--max-iter", type=int, default=1234)
    bt.add_argument("--reg", type=float, default=0.01)
    bt.add_argument("--trailing-rows", type=int, default=6300)
    bt.add_argument("--double", action="store_true", help="keep 64-bit features instead of narrowing")
    bt.add_argument("--replace", action="store_true", help="replace report and daily tables left in --out")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("trendlab-backtest").getOrCreate()
    if args.model == "logistic":
        run = logistic_backtest(spark, args.tables, args.threshold, tuple(args.train), tuple(args.test),
                                args.max_iter, args.reg, args.trailing_rows, float32=not args.double,
                                out_dir=args.out, show_summary=True)
    else:
        run = linear_backtest_run(spark, args.tables, tuple(args.train), tuple(args.test), args.max_iter,
                                  args.reg, float32=not args.double, out_dir=args.out)
    mode = "overwrite" if args.replace else "errorifexists"
    write_table(run.report, f"{args.out}/report", mode=mode)
    write_table(run.daily, f"{args.out}/daily", mode=mode)
    print(f"model {run.model_path}; {run.n_train} training rows; report and daily tables in {args.out}")


if __name__ == "__main__":
    main()
