"""Helpers for tables of vectors: which rows can take part, and blocks of rows as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, *columns: str) -> tuple[DataFrame, int, int]:
    """One row per ``vec_id`` with a whole, finite ``embedding`` (array<double>) and the named columns; how many; and their length.

    Rows without an id, and vectors that are null or empty or hold a null, NaN or infinite component, are left out, as are those
    whose length differs from the most common one (ties: the longest). Of rows that share an id, the smallest counts.
    """
    usable = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), *columns
    ).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    )
    common = usable.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return usable, 0, 0
    usable = usable.where(F.size("embedding") == common["size"])
    one = usable.groupBy("vec_id").agg(F.min(F.struct("embedding", *columns)).alias("row")).select("vec_id", "row.*")
    return one, common["n"], common["size"]


def matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    """A list column as a matrix with one row per value."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)
