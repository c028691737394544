"""Approximate nearest neighbours along several shifted Hilbert curves.

Each curve orders all vectors by their place in a random projection to a few
dimensions, cut into cells at shifted quantiles. Vectors with a large inner
product tend to lie near each other on some of the curves. The curve is
cut into key ranges of about equal size; a query is compared with its own
range and the two beside it, and the best of all curves are merged.

How many curves and ranges that takes depends on the vectors: clustered ones need few comparisons, evenly spread ones
many. Both numbers are chosen by the recall they reach on a sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors, and queries, compared in one task at once; a key range that holds or is asked by more is dealt over several tasks.
GROUP_ROWS = 8192
#: Rows of the sample whose nearest ones are looked up to measure recall.
TRIED_ROWS = 500
DIMENSIONS, CELL_BITS = 8, 3


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of ``cells`` (rows x dimensions, ``bits`` bits each) on the Hilbert curve.

    Works from the highest bit down: each level reflects or swaps the lower bits of the axes
    so that the parts of the curve join up; a Gray code then orders the corners.
    """
    axes = [np.asarray(a, np.uint64).copy() for a in cells.T]
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        below = np.uint64((1 << level) - 1)
        for i, axis in enumerate(axes):
            upper = (axis >> np.uint64(level)) & one
            change = np.where(upper, below, (axes[0] ^ axis) & below)
            axes[0] ^= change
            if i:
                axis ^= np.where(upper, np.uint64(0), change)
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint64(level)) & one, np.uint64((1 << level) - 1), np.uint64(0))
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << one | ((axis ^ turn) >> np.uint64(level)) & one
    return key


@dataclass(frozen=True)
class Curves:
    """Projections, cell limits and key ranges of all curves, fitted on a sample."""

    longest: float
    directions: np.ndarray  # curves x (length + 1) x dimensions
    limits: np.ndarray  # curves x dimensions x cells - 1
    ranges: list[np.ndarray]  # for each curve, the keys at which a further range begins

    def keys(self, curve: int, vectors: np.ndarray, query: bool) -> np.ndarray:
        # One more component turns the largest inner product into the smallest angle, whatever the lengths.
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        more = np.zeros_like(length) if query else np.sqrt(np.maximum(0, 1 - (length / self.longest) ** 2))
        placed = np.hstack([vectors / (length if query else self.longest), more]) @ self.directions[curve]
        cells = np.stack([np.searchsorted(cut, x) for cut, x in zip(self.limits[curve], placed.T)], axis=1)
        return hilbert_keys(cells, CELL_BITS)

    def range_of(self, curve: int, vectors: np.ndarray, query: bool) -> np.ndarray:
        return np.searchsorted(self.ranges[curve], self.keys(curve, vectors, query), side="right")


def fit_curves(sample: np.ndarray, longest: float, curves: int, ranges: int, seed: int) -> Curves:
    draw = np.random.default_rng(seed)
    length, cells = sample.shape[1] + 1, 1 << CELL_BITS
    directions = np.stack([np.linalg.qr(draw.normal(size=(length, min(DIMENSIONS, length))))[0] for _ in range(curves)])
    placed = np.hstack([sample / longest, np.sqrt(np.maximum(0, 1 - (np.linalg.norm(sample, axis=1, keepdims=True) / longest) ** 2))])
    limits = np.empty((curves, directions.shape[2], cells - 1))
    for curve in range(curves):
        for i, x in enumerate((placed @ directions[curve]).T):
            limits[curve, i] = np.quantile(x, (np.arange(1, cells) + draw.uniform(-0.5, 0.5)) / cells)
    fitted = Curves(longest, directions, limits, [])
    return Curves(longest, directions, limits, [range_limits(fitted.keys(curve, sample, False), ranges) for curve in range(curves)])


def range_limits(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The keys at which a further range begins, so that about equally many rows fall into each."""
    cut = np.unique(np.quantile(keys, np.linspace(0, 1, ranges + 1)[1:-1], method="lower").astype(np.uint64))
    # A key that many vectors share is one limit, not several: a query beside an empty range would miss the next filled one.
    return cut[cut > keys.min()]


def choose_curves(sample: np.ndarray, longest: float, k: int, recall: float, most_curves: int, most_ranges: int, seed: int) -> Curves:
    """The curves and key ranges that find ``recall`` of the sample's ``k`` nearest with the fewest comparisons.

    In a larger table the ``k`` nearest are nearer than in its sample, and so more easily found. If no choice
    finds enough, the one that finds most is taken.
    """
    every = fit_curves(sample, longest, most_curves, 1, seed)
    tried = np.unique(np.linspace(0, len(sample) - 1, TRIED_ROWS).astype(np.int64))
    product = sample[tried] @ sample.T
    product[np.arange(len(tried)), tried] = -np.inf
    k = max(1, min(k, len(sample) - 1))
    near = np.argpartition(-product, k - 1, axis=1)[:, :k]
    keys = [(every.keys(curve, sample, False), every.keys(curve, sample[tried], True)) for curve in range(most_curves)]
    choices, ranges = [], most_ranges
    while ranges == most_ranges or ranges >= 8:
        found, work, cuts = np.zeros(near.shape, bool), 0.0, []
        for key, own in keys:
            cuts.append(range_limits(key, ranges))
            part, own = (np.searchsorted(cuts[-1], x, side="right") for x in (key, own))
            found |= np.abs(part[near] - own[:, None]) <= 1
            rows = np.pad(np.bincount(part, minlength=len(cuts[-1]) + 1), 1)
            work += (rows[own] + rows[own + 1] + rows[own + 2]).mean()
            if found.mean() >= recall:
                break
        choices.append((-min(found.mean(), recall), work, len(choices), cuts))
        ranges //= 2
    cuts = min(choices)[-1]
    return Curves(longest, every.directions[: len(cuts)], every.limits[: len(cuts)], cuts)


def _spread(ids: np.ndarray) -> np.ndarray:
    """Numbers to deal rows by, even where the ids themselves have a common step."""
    return (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64)


def _each(times: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each of ``times``, one after the other."""
    return np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)


def _matrix(column: pa.Array, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def best_pairs(queries: np.ndarray, query_ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest inner products of each query: its position, the other's id, the product. Ties go to smaller ids."""
    queries, others = queries.astype(np.float64), others.astype(np.float64)
    # Matrix products round differently from place to place, so they only choose whom to compare in one fixed order.
    slack = 1e-12 * np.linalg.norm(queries, axis=1, keepdims=True) * np.linalg.norm(others, axis=1).max()
    out = []
    for first in range(0, len(queries), 64):
        last = first + 64
        rough = queries[first:last] @ others.T
        rough[query_ids[first:last, None] == other_ids] = -np.inf
        least = np.partition(rough, -k, axis=1)[:, -k, None] if rough.shape[1] > k else -np.inf
        q, o = np.nonzero((rough >= least - slack[first:last]) & (rough > -np.inf))
        own, score = queries[first:last], np.zeros(len(q))
        for i in range(others.shape[1]):
            score += own[q, i] * others[o, i]
        order = np.lexsort((other_ids[o], -score, q))
        q, o, score = q[order], o[order], score[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        out.append((q[best] + first, other_ids[o[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(vectors: DataFrame, queries: str, k: int = 20, recall: float = 0.92, most_curves: int = 24, most_ranges: int = 1024, sample_rows: int = 20_000, seed: int = 3) -> DataFrame:
    """Find the ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of floats or doubles); other columns are ignored. ``queries`` is an
    SQL condition on ``vec_id`` that picks the rows to search for, among all rows with another id. Returns ``query_id, rank, vec_id, score``, with
    products in double precision and ties in favour of smaller ids.

    Vectors that are null or zero or hold a null, NaN or infinite component take no part, nor do those
    whose length differs from the most common one (ties: the longest). Rows that repeat a ``vec_id`` count once, with their best product. Without
    vectors there are no rows.

    Curves are fitted on about ``sample_rows`` vectors, which also decide how many curves and key ranges reach ``recall``; all vectors are
    indexed. A query meets three ranges on each curve, a fixed share of a large table, so recall holds as the table grows.
    """
    spark = vectors.sparkSession
    double = dict(vectors.dtypes)["embedding"] == "array<double>"
    kind = np.dtype(np.float64 if double else np.float32)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>" if double else "array<float>").alias("embedding"))
    usable = usable.withColumn("length", length).where("vec_id is not null and length > 0 and length < double('Infinity')")
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max("length").alias("longest"))
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    usable = usable.where(F.size("embedding") == common["size"]).select("vec_id", "embedding", F.expr(queries).alias("asked"))
    share = min(1.0, sample_rows / common["n"])
    sample = usable.where((F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20))).select("embedding").toArrow()["embedding"]
    if len(sample) == 0:
        sample = usable.select("embedding").limit(1).toArrow()["embedding"]
    sample = sample.combine_chunks().flatten().to_numpy().reshape(len(sample), -1).astype(np.float64)
    # Even at either end of a curve, where a query meets two ranges, these hold more than ``k`` vectors.
    fitted = choose_curves(sample, common["longest"], k, recall, most_curves, max(1, min(most_ranges, common["n"] // (2 * k))), seed)
    curves, ranges = len(fitted.ranges), max(map(len, fitted.ranges)) + 1
    index = spark.sparkContext.broadcast(fitted)

    def unpacked(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((2, curves, ranges), np.int64)
        for batch in batches:
            if batch.num_rows:
                vector, asked = unpacked(batch), batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
                for curve in range(curves):
                    count[0, curve] += np.bincount(index.value.range_of(curve, vector, False), minlength=ranges)
                    if asked.any():
                        own = np.bincount(index.value.range_of(curve, vector[asked], True), minlength=ranges)
                        count[1, curve] += own
                        count[1, curve, 1:] += own[:-1]
                        count[1, curve, :-1] += own[1:]
        curve, part = np.nonzero(count.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (curve, part, *count[:, curve, part])], ["curve", "part", "n", "queries"])

    load = np.zeros((2, curves, ranges), np.int64)
    counts = usable.mapInArrow(counted, "curve bigint, part bigint, n bigint, queries bigint").groupBy("curve", "part")
    for row in counts.agg(F.sum("n").alias("n"), F.sum("queries").alias("queries")).collect():
        load[:, row["curve"], row["part"]] = row["n"], row["queries"]
    # Every block of a range's vectors meets every block of its queries in a task of its own.
    vector_blocks, query_blocks = np.maximum(1, -(-load // GROUP_ROWS))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                vector, ids, asked = unpacked(batch), batch.column(0).to_numpy(), np.flatnonzero(batch.column(2).to_numpy(zero_copy_only=False))
                packed, spread = pa.array([x.tobytes() for x in vector.astype(kind, copy=False)], pa.binary()), _spread(ids)
                for curve in range(curves):
                    part = index.value.range_of(curve, vector, False)
                    times = query_blocks[curve, part]
                    places = [(np.repeat(np.arange(len(ids)), times), np.repeat(part, times), np.repeat(spread % vector_blocks[curve, part], times), _each(times), np.zeros(times.sum(), bool))]
                    own = index.value.range_of(curve, vector[asked], True) if len(asked) else asked
                    for near in (own - 1, own, own + 1):
                        inside = (near >= 0) & (near <= len(index.value.ranges[curve]))
                        query, near = asked[inside], near[inside]
                        times = vector_blocks[curve, near]
                        places.append((np.repeat(query, times), np.repeat(near, times), _each(times), np.repeat(spread[query] % query_blocks[curve, near], times), np.ones(times.sum(), bool)))
                    row, *columns = (np.concatenate(x) for x in zip(*places))
                    for first in range(0, len(row), 10_000):
                        some = slice(first, first + 10_000)
                        values = [np.full(len(row[some]), curve), *(x[some] for x in columns), ids[row[some]]]
                        yield pa.RecordBatch.from_arrays([*map(pa.array, values), packed.take(pa.array(row[some]))], ["curve", "part", "vectors", "queries", "asked", "vec_id", "vector"])

    def compared(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asked = group["asked"].to_numpy()
        ids, vector = group["vec_id"].to_numpy(), _matrix(group["vector"], kind)
        if not asked.any() or asked.all():
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query, other, score = best_pairs(vector[asked], ids[asked], vector[~asked], ids[~asked], k)
        return pa.table({"query_id": ids[asked][query], "vec_id": other, "score": score})

    placed = usable.mapInArrow(dealt, "curve bigint, part bigint, vectors bigint, queries bigint, asked boolean, vec_id bigint, vector binary")
    pairs = placed.groupBy("curve", "part", "vectors", "queries").applyInArrow(compared, "query_id bigint, vec_id bigint, score double")
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
