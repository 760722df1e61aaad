"""User functions with null-in, null-out behaviour.

A user-written Python function is applied row by row through Arrow batches.
Any null argument short-circuits to a null result before the function runs, so
user code never sees ``None``.  Built-in column functions are faster; use this
only for logic they cannot express.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import functions as F


def strict_udf(fn: Callable, return_type):
    """Wrap ``fn`` as an Arrow-backed UDF that returns null when any argument is null."""

    def guarded(*args):
        if any(a is None for a in args):
            return None
        return fn(*args)

    return F.udf(guarded, returnType=return_type, useArrow=True)
