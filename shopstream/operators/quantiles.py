"""Exact quantiles of several columns, without gathering any column in one task.

Each wanted quantile has a bracket of values that holds it, at first the whole
column. As long as a bracket holds more than ``MOST_VALUES`` rows, a mergeable sketch
(``percentile_approx``) gives two closer values around the quantile, and one
aggregate counts the rows below and inside. Every such step leaves a few rows in
``accuracy``, so even very large tables need two or three. The values left are
counted and put in order, and the wanted ranks are read off.

Every step serves all columns and quantiles at once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000
#: Rows of a bracket that may be put in order in one task.
MOST_VALUES = 200_000


def exact_quantiles(
    df: DataFrame, counts: Mapping[str, int], probs: Sequence[float], accuracy: int = DEFAULT_ACCURACY
) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles at position ``p * (n - 1)`` of the ascending values of each column.

    ``counts`` maps each column to its number of non-null values; a column without values has null quantiles.
    """
    wanted = [(c, i, p * (n - 1)) for c, n in counts.items() if n for i, p in enumerate(probs)]
    result: dict[str, list[float | None]] = {c: [None] * len(probs) for c in counts}
    if not wanted:
        return result
    value = [F.col(c).cast("double") for c, _, _ in wanted]
    held = [v.isNotNull() for v in value]
    below, inside = [0] * len(wanted), [counts[c] for c, _, _ in wanted]
    wide = [k for k, n in enumerate(inside) if n > MOST_VALUES]
    while wide:
        around = []
        for k in wide:
            position, n = wanted[k][2] - below[k], inside[k]
            low = max(0.0, math.floor(position) / n - 2 / accuracy)
            high = min(1.0, (math.ceil(position) + 1) / n + 2 / accuracy)
            around.append(F.percentile_approx(F.when(held[k], value[k]), [low, high], accuracy).alias(f"q{k}"))
        brackets = df.agg(*around).first()
        for k in wide:
            held[k] = value[k].between(*brackets[f"q{k}"])
        rows = df.agg(*[F.count_if(x).alias(f"{name}{k}") for k in wide for name, x in (("b", value[k] < brackets[f"q{k}"][0]), ("i", held[k]))]).first()
        before = list(inside)
        for k in wide:
            below[k], inside[k] = rows[f"b{k}"], rows[f"i{k}"]
        # A bracket that no longer shrinks is full of equal values, which count as one each below.
        wide = [k for k in wide if MOST_VALUES < inside[k] < before[k]]
    found = df.select(F.inline(F.array_compact(F.array(*[F.when(h, F.struct(F.lit(k).alias("k"), v.alias("v"))) for k, (h, v) in enumerate(zip(held, value))]))))
    ranked = found.groupBy("k", "v").agg(F.count("*").alias("n")).withColumn("upto", F.sum("n").over(Window.partitionBy("k").orderBy("v")))
    of = lambda numbers: F.element_at(F.lit(numbers), F.col("k") + 1)
    upto = of(below) + F.col("upto")
    first, second = (of([rounded(w[2]) for w in wanted]) for rounded in (math.floor, math.ceil))
    at = ranked.groupBy("k").agg(F.min(F.when(upto > first, F.col("v"))), F.min(F.when(upto > second, F.col("v"))))
    for k, low, high in at.collect():
        c, i, position = wanted[k]
        result[c][i] = low + (high - low) * (position - math.floor(position))
    return result
