"""Near-duplicate vectors by an exact range join in a metric space.

The angle between vectors is a metric, so vectors close to each other have similar angles
to any third one. Every vector belongs to the cell of its nearest pivot. The
triangle inequality tells which other cells may hold a vector within the wanted
angle, and the vector is sent to those as a visitor. Each cell then
finds its own links, without knowing the others.

It also spares work where copies crowd: vectors within half the wanted angle of
their pivot are all linked to each other and need no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components, smallest_connected
from shopstream.llm.storage import stored
from shopstream.llm.vectors import finite_vectors, matrix

#: Vectors of one block; two blocks meet in a task.
BLOCK_ROWS = 8192
#: Sizes of pivot sets to choose from.
PIVOTS = (8, 32, 128, 512)
#: Angles within this of a limit are decided by comparing vectors, as rounding could tip them.
SLACK = 1e-6


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def place(rows: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For unit vectors: their cell, whether they lie within half the ``reach`` of its pivot, and the cells to visit (rows x pivots).

    If u lies in cell j within ``reach`` of v, then angle(v, j) <= reach + angle(u, j) <= reach + angle(u, own) <= 2 reach + angle(v, own).
    A vector visits only cells before its own, so each pair of cells is compared once.
    """
    angles = np.arccos(np.clip(rows @ pivots.T, -1, 1))
    own = angles.argmin(axis=1)
    nearest = angles[np.arange(len(rows)), own]
    visits = (angles <= nearest[:, None] + 2 * reach + SLACK) & (np.arange(len(pivots)) < own[:, None])
    return own, nearest <= reach / 2 - SLACK, visits


def choose_pivots(sample: np.ndarray, n: int, reach: float) -> np.ndarray:
    """Pivots at least ``reach`` apart, as many as make the join of ``n`` rows cheapest, by what the sample shows."""
    apart: list[int] = []
    least = np.cos(reach)
    for i in range(len(sample)):
        if not apart or (sample[apart] @ sample[i]).max() < least:
            apart.append(i)
            if len(apart) == PIVOTS[-1]:
                break
    best = None
    for count in PIVOTS:
        own, core, visits = place(sample, sample[apart[:count]], reach)
        home = np.bincount(own, minlength=len(apart[:count])) / len(sample)
        inner = np.bincount(own[core], minlength=len(home)) / len(sample)
        visitors = visits.mean(axis=0)
        compared = n * n * (home * home / 2 - inner * inner / 2 + home * visitors).sum()
        # Sending a row to a further cell takes as long as some hundred comparisons.
        cost = compared + 300 * n * (home + visitors).sum()
        if best is None or cost < best[0]:
            best = cost, sample[apart[:count]]
    return best[1]


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs with a cosine of at least ``least``, in parts; with ``same``, a is b and each pair comes once."""
    for first in range(0, len(a), 512):
        x, y = np.nonzero(a[first : first + 512] @ b.T >= least)
        x += first
        if same:
            x, y = x[x < y], y[x < y]
        yield x, y


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95, sample_rows: int = 5_000) -> DataFrame:
    """Count each vector's links to others with a cosine of at least ``least_cosine``, and group what links connect.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Returns one row per ``vec_id``: ``n_links``,
    ``component_id`` (the smallest ``vec_id`` reachable, itself included) and ``kept``, true for one vector of each group. All pairs are found.

    Vectors that are null or zero, hold a null, NaN or infinite component, or differ in length from most link with nothing. Rows
    that share a ``vec_id`` count as one, the smallest usable one; rows without an id are left out. An empty table gives no rows.

    Pivots are chosen from about ``sample_rows`` vectors. A cell is cut into blocks that meet in pairs, so a crowded one spreads over many
    tasks. Vectors without near neighbours and without clusters lie about equally far from all pivots; they visit most cells, and
    the work then grows with the square of the table.
    """
    reach = float(np.arccos(least_cosine))
    spark = vectors.sparkSession
    usable, n, length = finite_vectors(vectors.where(F.exists("embedding", lambda x: x != 0)))
    ids = vectors.where("vec_id is not null").select(F.col("vec_id").cast("bigint").alias("vec_id")).distinct()
    if not n:
        return ids.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    usable = stored(usable, "vectors")
    share = int(min(1.0, sample_rows / n) * (1 << 20))
    some = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share).orderBy(F.xxhash64("vec_id", F.lit(1))).toArrow()
    if not some.num_rows:
        some = usable.orderBy("vec_id").limit(1).toArrow()
    pivots = spark.sparkContext.broadcast(choose_pivots(unit(matrix(some["embedding"], length)), n, reach))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                rows = unit(matrix(batch.column(1), length))
                own, core, visits = place(rows, pivots.value, reach)
                row, cell = np.nonzero(visits)
                row, cell = np.concatenate([np.arange(len(rows)), row]), np.concatenate([own, cell])
                # 0: next to the pivot, 1: elsewhere in its cell, 2: visitor.
                role = np.concatenate([np.where(core, 0, 1), np.full(len(visits.nonzero()[0]), 2)])
                for first in range(0, len(row), 10_000):
                    part = slice(first, first + 10_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell[part]), pa.array(role[part]), batch.column(0).take(pa.array(row[part])), pa.array([x.tobytes() for x in rows[row[part]]], pa.binary())],
                        ["cell", "role", "vec_id", "vector"],
                    )

    cells = stored(usable.select("vec_id", "embedding").mapInArrow(placed, "cell bigint, role bigint, vec_id bigint, vector binary"), "cells")
    # A row per cell, so at most as many as there are pivots.
    sizes = cells.groupBy("cell").agg(*(F.ceil(F.count_if(F.col("role") == role) / BLOCK_ROWS).alias(f"blocks{role}") for role in range(3)))
    dealt = cells.join(F.broadcast(sizes), "cell")
    before = F.when(F.col("role") == 0, 0).when(F.col("role") == 1, F.col("blocks0")).otherwise(F.col("blocks0") + F.col("blocks1"))
    own_blocks = F.col("blocks0") + F.col("blocks1")
    dealt = dealt.withColumn("block", before + F.pmod(F.xxhash64("vec_id"), F.element_at(F.array("blocks0", "blocks1", "blocks2"), (F.col("role") + 1).cast("int"))))
    # Blocks next to the pivot do not meet each other, nor do visitors.
    others = F.sequence(F.when(F.col("role") == 0, F.col("blocks0")).otherwise(F.lit(0)), F.when(F.col("role") == 2, own_blocks).otherwise(own_blocks + F.col("blocks2")) - 1)
    others = F.when((F.col("role") == 0) & (own_blocks + F.col("blocks2") == F.col("blocks0")), F.array().cast("array<bigint>")).otherwise(others)
    dealt = dealt.withColumn("other", F.explode(others)).select(
        "cell", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "vec_id", "vector"
    )

    def compared(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        a, b = group["a"][0].as_py(), group["b"][0].as_py()
        block, ids = group["block"].to_numpy(), group["vec_id"].to_numpy()
        rows = np.frombuffer(b"".join(group["vector"].to_pylist())).reshape(len(ids), length)
        left, right = np.flatnonzero(block == a), np.flatnonzero(block == b)
        links, low = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for x, y in linked_pairs(rows[left], rows[right], least_cosine, a == b):
            x, y = left[x], right[y]
            links += np.bincount(x, minlength=len(ids)) + np.bincount(y, minlength=len(ids))
            # Links found so far stay as one step from each vector to the smallest it is connected to.
            low = smallest_connected(len(ids), np.concatenate([np.arange(len(ids)), x]), np.concatenate([low, y]))
        found = links > 0
        return pa.table({"vec_id": ids[found], "low": ids[low[found]], "n": links[found]})

    found = dealt.groupBy("cell", "a", "b").applyInArrow(compared, "vec_id bigint, low bigint, n bigint")
    core = cells.where("role = 0")
    crowd = core.groupBy("cell").agg(F.min("vec_id").alias("low"), (F.count("*") - 1).alias("n"))
    found = stored(found.unionByName(core.join(F.broadcast(crowd), "cell").select("vec_id", "low", "n")), "vector-links")
    groups = connected_components(found.where("low < vec_id").select(F.col("vec_id").alias("node"), "low"))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    named = ids.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
