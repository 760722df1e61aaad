"""trendlab: price-series features, models and backtests as Spark DataFrame jobs.

The library turns raw daily price downloads into a curated series, derives
next-day returns and moving-average slopes per symbol, labels the days,
fits logistic and ridge models and reports how following their calls
would have performed.  Every step is a ``DataFrame -> DataFrame`` function
that composes with ``df.transform`` and runs on any number of symbols,
including one series far longer than the rest.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run in Spark tasks (user functions,
# mapInPandas solvers) travel with the task by value, so executors need not
# have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
