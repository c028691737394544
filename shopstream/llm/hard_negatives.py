"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

For an anchor, the positives are its best-scoring rows of the same label. A hard
negative has another label and a score just below a positive's. Candidates
are dealt into blocks; in each block every dimension keeps a list of the
candidates sorted by their component. A search reads all lists in step, each
from the end that suits the sign of the anchor's component, and scores whom it meets.
What it has not met yet can score no more than the components at the
lists' current places allow, so it stops once that threshold lies strictly below the
last score it needs. The blocks' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.llm.vectors import finite_vectors, matrix

#: Candidates, and anchors, that meet in one task: about 10 MB in 64 dimensions.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 2_048


class SortedLists:
    """A block of candidates with one sorted list per dimension. ``rows`` are whole numbers."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        by_id = np.argsort(ids)
        self.ids, self.labels, rows = ids[by_id], labels[by_id], rows[by_id]
        self.rows = rows
        self.order = np.argsort(rows, axis=0, kind="stable").astype(np.int32).T.copy()  # dimension x place, smallest first
        self.sorted = np.take_along_axis(rows.T, self.order, axis=1)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, lowest: np.ndarray, highest: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores: places and scores of its ``k`` best allowed candidates, ties to smaller ids."""
        n, down = len(self.ids), anchor >= 0
        met, scores = np.zeros(n, bool), np.zeros(n, self.rows.dtype)
        depth, step = 0, max(16, n // 64)
        while depth < n:
            end = min(n, depth + step)
            now = np.zeros(n, bool)
            now[self.order[down, n - end : n - depth]] = True
            now[self.order[~down, depth:end]] = True
            new = np.flatnonzero(now & ~met)
            met[new] = True
            scores[new] = self.rows[new] @ anchor
            threshold = anchor[down] @ self.sorted[down, n - end] + anchor[~down] @ self.sorted[~down, end - 1]
            depth, step = end, 2 * step
            seen = np.flatnonzero(met & allowed)
            found = scores[seen]
            # A window is settled if nothing unmet can reach its k-th score, or the window itself.
            if all(threshold < low or np.count_nonzero((found > threshold) & (found >= low) & (found <= high)) >= k for low, high in zip(lowest, highest)):
                break
        out = []
        for low, high in zip(lowest, highest):
            inside = (found >= low) & (found <= high)
            places, values = seen[inside], found[inside]
            best = np.lexsort((places, -values))[:k]
            out.append((places[best], values[best]))
        return out


def _exact(rows: np.ndarray, anchors: np.ndarray) -> np.dtype:
    """Doubles multiply fast and are exact for whole numbers up to 2^53; beyond it, 64-bit integers."""
    largest = max((float(np.abs(x).max()) for x in (rows, anchors) if x.size), default=0.0)
    return np.dtype(np.float64) if largest * largest * rows.shape[1] < 2**53 else np.dtype(np.int64)


def _searched(candidates: DataFrame, anchors: DataFrame, n: int, length: int, k: int, same_label: bool) -> DataFrame:
    """Each block's ``k`` best candidates for every window of every anchor: ``anchor_id, wanted, vec_id, score``.

    ``anchors`` has ``vec_id, label, row`` and ``wanted``, an array of windows ``(id, low, high)``.
    """
    blocks = -(-n // BLOCK_ROWS)
    parts = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    hashed = F.xxhash64("vec_id")
    # A stated set of anchors meets all candidates, block by block.
    left = candidates.withColumn("block", F.pmod(hashed, F.lit(blocks))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    right = anchors.withColumn("part", F.pmod(F.shiftright(hashed, 32), F.lit(parts)).cast("int")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))

    def best(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if block.num_rows and asked.num_rows:
            rows, wanted = matrix(block["row"], length), matrix(asked["row"], length)
            kind = _exact(rows, wanted)
            lists = SortedLists(block["vec_id"].to_numpy(), block["label"].to_numpy(), rows.astype(kind))
            for anchor, vec_id, label, windows in zip(wanted.astype(kind), asked["vec_id"].to_pylist(), asked["label"].to_pylist(), asked["wanted"].to_pylist()):
                allowed = ((lists.labels == label) == same_label) & (lists.ids != vec_id)
                low, high = (np.array([w[x] for w in windows], np.int64) for x in ("low", "high"))
                for window, (places, scores) in zip(windows, lists.search(anchor, allowed, low, high, k)):
                    out.append((np.full(len(places), vec_id), np.full(len(places), window["id"]), lists.ids[places], scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "wanted", "vec_id", "score"), columns)))

    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(best, "anchor_id bigint, wanted bigint, vec_id bigint, score bigint")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """The best rows of other labels that score between two percentages of a positive's score.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored. ``anchors`` is an SQL condition on
    ``vec_id``. Components become ``floor(scale * x)``, and a score is the whole-number inner product with the anchor. An anchor's
    positives are its ``positives`` best other rows of the same label, and each has up to ``negatives`` negatives; higher scores come first,
    ties by smaller ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. A positive without
    a negative in its range, as with every negative score, gives no row.

    Rows without a label or an id take no part, nor do vectors that are null or hold a null, NaN or infinite component, that differ
    in length from most, or that are too long for their products to fit 64 bits. Of rows that share a ``vec_id``, the smallest counts.
    """
    labelled = vectors.where("label is not null").select("vec_id", "embedding", F.col("label").cast("bigint").alias("label"))
    usable, n, length = finite_vectors(labelled, "label")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x) * scale + 1, F.lit(2)))
    rows = stored(
        usable.where(square < 2.0**62).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x * scale)).alias("row")),
        "candidates",
    )
    asked = stored(rows.where(F.expr(anchors)), "anchors")
    any_score = F.array(F.struct(F.lit(0).cast("bigint").alias("id"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    best = _ranked(_searched(rows, asked.withColumn("wanted", any_score), n, length, positives, True), positives)
    best = stored(best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    share = [F.col("positive_score").cast("decimal(20,0)") * p / 100 for p in percent]
    window = F.struct(F.col("positive_id").alias("id"), F.ceil(share[0]).cast("bigint").alias("low"), F.floor(share[1]).cast("bigint").alias("high"))
    windows = best.withColumn("window", window).where("window.low <= window.high").groupBy("anchor_id").agg(F.collect_list("window").alias("wanted"))
    asked = asked.join(windows, asked["vec_id"] == windows["anchor_id"]).select("vec_id", "label", "row", "wanted")
    found = _ranked(_searched(rows, asked, n, length, negatives, False), negatives)
    found = found.select("anchor_id", F.col("wanted").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(best, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
