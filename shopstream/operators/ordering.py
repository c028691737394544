"""Previews: the first or last rows of a table in an explicit order.

Spark has no row index, so a preview always names its order. Both are planned
as a distributed top-k (each partition keeps ``n`` rows), never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ascending ``order``, nulls last."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)


def last_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The last ``n`` rows of ascending ``order`` (nulls last), returned in that order."""
    tail = df.orderBy(*[F.desc_nulls_first(c) for c in order]).limit(n)
    return tail.orderBy(*[F.asc_nulls_last(c) for c in order])
