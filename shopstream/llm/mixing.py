"""Mix document sources to target weights by balanced sampling.

Every source gets a target number of words. A document is taken as often as
its source's target holds its words: whole copies for certain, and one more
with the probability that is left. The cube method draws these last copies. It
moves the probabilities of a few documents at a time in a direction that
changes neither the words nor the documents taken in total, until one
of them is settled. At most two documents per group stay open; those of
all groups are balanced again, and the last two of a source are landed.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

#: Documents balanced together in one task.
GROUP_ROWS = 2_000
_SETTLED = 1e-9


def word_count(text: str) -> F.Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per document: ``source, size``. Sources ordered by code point
    (null last) get the ``weights`` in turn. Together they share ``share`` times all
    words; a source stops at ``most`` times its own, and what it leaves goes to the others by weight.
    Returns ``source, source_size, documents, target``, one row per source. That table
    is ranked in one task, as it grows with the sources and not with their documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = sources.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int")))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everyone)
    # With the sources before one at their limit, the level is what the rest gets per unit of weight.
    level = (F.lit(float(share)) * total - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum(
        "weight"
    ).over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        sources.withColumn("limit", F.lit(float(most)) * F.col("source_size"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))).over(everyone))
        .select("source", "source_size", "documents", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def _way(sizes: np.ndarray, first: int) -> np.ndarray:
    """The change of one document's chance that is spread over the others so that words and documents stay equal in total.

    It is that document's direction projected into the null space of the two totals, and zero if nothing can balance it.
    """
    apart = sizes - sizes.mean()
    way = -np.full(len(sizes), 1 / len(sizes))
    if spread := apart @ apart:
        way -= apart[first] / spread * apart
    way[first] += 1
    way[np.abs(way) < _SETTLED] = 0
    return way


def _move(chance: np.ndarray, way: np.ndarray, draw: random.Random) -> np.ndarray:
    """Move along ``way`` or against it until a chance is 0 or 1; on average nothing changes."""
    goes = way != 0
    up, down = (1 - chance[goes]) / np.abs(way[goes]), chance[goes] / np.abs(way[goes])
    ahead, back = np.where(way[goes] > 0, up, down).min(), np.where(way[goes] > 0, down, up).min()
    moved = chance + way * (ahead if draw.random() * (ahead + back) < back else -back)
    return np.where(moved < _SETTLED, 0.0, np.where(moved > 1 - _SETTLED, 1.0, moved))


def balance(chance: np.ndarray, size: np.ndarray, draw: random.Random, land: bool, together: int = 24) -> np.ndarray:
    """Settle chances to 0 or 1, keeping the expected words and documents in total.

    ``together`` documents are open at a time, and the first of them is settled against the others, so that
    with large documents first only small ones are left. Up to two stay between 0 and 1; with ``land`` they are
    settled too, keeping the words as far as possible.
    """
    out, size = chance.astype(float), size.astype(float)
    waiting = np.flatnonzero((out > 0) & (out < 1))
    still, waiting = waiting[:together], waiting[together:]
    while len(still):
        for first in range(len(still)):
            way = _way(size[still], first)
            if way.any():
                break
        else:
            if not land:
                break
            way = np.array([size[still[-1]], -size[still[0]]] if len(still) == 2 and size[still].any() else [1.0, 0.0][: len(still)])
        out[still] = _move(out[still], way, draw)
        still = still[(out[still] > 0) & (out[still] < 1)]
        more = together - len(still)
        still, waiting = np.concatenate([still, waiting[:more]]), waiting[more:]
    return out


def _settled(rows: DataFrame, groups: DataFrame, seed: int, last: bool) -> DataFrame:
    """Balance each group on its own; large documents first, so that only small ones stay open."""

    def settle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("order", "ascending"), ("doc_id", "ascending")])
        draw = random.Random(f"{seed} {table['source'][0].as_py()} {table['group'][0].as_py()} {last}")
        chance = balance(table["chance"].to_numpy(), table["size"].to_numpy(), draw, last)
        return table.set_column(table.column_names.index("chance"), "chance", pa.array(chance)).drop_columns("group")

    schema = rows.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")
    return groups.groupBy("source", "group").applyInArrow(settle, schema)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2, seed: int = 7) -> DataFrame:
    """Decide how often each document is taken.

    ``docs`` needs ``doc_id, text, source``; other columns are ignored. Returns one row per input row:
    ``doc_id, size`` (words), ``source_size, target`` (of its source), ``copies`` and ``taken`` (words taken, repeats
    counted). No document is taken more than ``most`` times, rounded up. A null source is a source of its own;
    null and empty texts have size 0. The same rows give the same result in any order. An empty table gives no rows.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), word_count("text").alias("size")), "document-sizes")
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(rate + _SETTLED))
        .withColumn("chance", F.greatest(F.lit(0.0), rate - F.col("whole")))
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .select("doc_id", "source", "size", "source_size", "target", "whole", "chance", "order", "documents")
    )
    largest = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    groups = F.ceil(F.col("documents") / GROUP_ROWS)
    done = []
    while True:
        last = largest <= GROUP_ROWS
        group = F.lit(0).cast("bigint") if last else F.pmod(F.col("order"), groups)
        rows = stored(_settled(rows, rows.withColumn("group", group), seed, last), "mixed")
        if last:
            break
        # Two documents of each group are open at most; they meet again in fewer groups.
        largest = 2 * math.ceil(largest / GROUP_ROWS)
        groups = F.ceil(groups * 2 / GROUP_ROWS)
        done.append(rows.where("chance in (0, 1)"))
        rows = rows.where("chance not in (0, 1)")
    for settled in done:
        rows = rows.unionByName(settled)
    copies = (F.col("whole") + F.col("chance")).cast("bigint")
    return rows.select("doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as ``mix`` takes it, with all its columns.

    Rows that share a ``doc_id`` share the largest number of copies among them; rows without one are left out.
    """
    copies = mix(docs, **settings).where("copies > 0").groupBy(F.col("doc_id").alias("_taken")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies, docs["doc_id"] == F.col("_taken"))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))).drop("_taken", "_copies", "_copy")
