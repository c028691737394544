"""Judge document quality from the text and from where it was published.

A text's evidence comes from the words and the shape that good and bad documents
show. Sites add what their other documents tell: the average of a host, and of each path
in it, is estimated by empirical Bayes, so that a path with few documents leans on its host
and a host with few documents on the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.llm.text import flat_bytes, slices, word_bounds

#: Words are hashed into so many cells, which bounds the model.
CELLS = 1 << 18
_SHAPES, _STEPS = 4, 16

_INK = np.ones(256, bool)
_INK[[9, 10, 11, 12, 13, 32]] = False
_UPPER = np.zeros(256, bool)
_UPPER[ord("A") : ord("Z") + 1] = True
_PLAIN = np.zeros(256, bool)
_PLAIN[ord("a") : ord("z") + 1] = True
_PLAIN[128:] = True
_PLAIN |= _UPPER
_LOWER = np.where(_UPPER, np.arange(256) + 32, np.arange(256)).astype(np.uint64)
_STEP = 0x9E3779B97F4A7C15


def features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row and feature, each once: the words of a text, and four measures of its shape in steps.

    The measures are the shares of capitals, of other signs, and of repeated words, and the number of words.
    """
    rows = len(bounds) - 1
    starts, ends, row = word_bounds(data, _PLAIN, bounds)
    powers = np.full(len(data), _STEP, np.uint64)
    back = np.full(len(data), pow(_STEP, -1, 1 << 64), np.uint64)
    powers[:1] = back[:1] = 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(7)) * np.multiply.accumulate(powers), out=total[1:])
    word = (total[ends] - total[starts]) * np.multiply.accumulate(back)[starts]
    cell = ((word ^ word >> np.uint64(32)) * np.uint64(_STEP) >> np.uint64(46)).astype(np.int64)
    pairs = np.unique(row * CELLS + cell)
    count = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])
    ink, words = np.maximum(1, count(_INK[data])), np.bincount(row, minlength=rows)
    new = np.bincount(pairs // CELLS, minlength=rows)
    shape = [count(_UPPER[data]) / ink, count((_INK & ~_PLAIN)[data]) / ink, 1 - new / np.maximum(1, words)]
    steps = [np.minimum(_STEPS - 1, (x**0.5 * _STEPS)).astype(np.int64) for x in shape] + [np.minimum(_STEPS - 1, np.log2(words + 1)).astype(np.int64)]
    shaped = [np.arange(rows) * (_SHAPES * _STEPS) + i * _STEPS + x for i, x in enumerate(steps)]
    width = _SHAPES * _STEPS
    every = np.concatenate(shaped)
    return np.concatenate([pairs // CELLS, every // width]), np.concatenate([pairs % CELLS, CELLS + every % width])


def _fit_logistic(marks: np.ndarray, good: np.ndarray, ridge: float = 1.0, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Weights and constant of a logistic regression, by Newton's method with a penalty on large weights."""
    x = np.hstack([marks, np.ones((len(marks), 1), np.float32)])
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(rounds):
        likely = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - likely) - penalty * weights
        curve = (x * (likely * (1 - likely) + 1e-6)[:, None].astype(np.float32)).T @ x
        step = np.linalg.solve(curve + np.diag(penalty), slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, telling: int = 400) -> tuple[np.ndarray, float]:
    """Log-odds that each feature gives for a good document, and the log-odds before any evidence.

    ``labels`` has ``doc_id`` and a boolean ``good``. About ``most_labels`` of them are used, chosen by a hash of the id, which bounds what is sent to every
    task and what the driver fits. Of the words, the ``telling`` ones count whose share differs most between good
    and bad documents, measured in standard errors; a logistic regression then weighs them together with the shape.
    """
    labels = labels.where("doc_id is not null and good is not null").select(F.col("doc_id").alias("_labelled"), F.col("good").cast("int").alias("good"))
    share = min(1.0, most_labels / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("_labelled"), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["_labelled"])
    known = docs.join(F.broadcast(labels), docs["doc_id"] == F.col("_labelled")).select("good", F.coalesce("text", F.lit("")).cast("binary"))
    size = CELLS + _SHAPES * _STEPS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size + 1), np.int64)
        for batch in batches:
            for part in slices(batch, 1):
                good = part.column(0).to_numpy()
                row, feature = features(*flat_bytes(part.column(1)))
                counts += np.bincount(good[row] * (size + 1) + feature, minlength=2 * (size + 1)).reshape(2, -1)
                counts[:, size] += np.bincount(good, minlength=2)
        good, feature = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(good), pa.array(feature), pa.array(counts[good, feature])], ["good", "feature", "n"])

    table = known.mapInArrow(counted, "good bigint, feature bigint, n bigint").groupBy("good", "feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, size + 1))
    counts[table["good"].to_numpy(), table["feature"].to_numpy()] = table["n"].to_numpy()
    documents, counts = counts[:, size:], counts[:, :size]
    odds = np.zeros(size)
    if not documents.all():
        return odds, float(np.log((documents[1, 0] + 1) / (documents[0, 0] + 1)))
    rate = (counts + 0.5) / (documents + 1)
    apart = np.abs(rate[1] - rate[0]) / np.sqrt((rate * (1 - rate) / (documents + 1)).sum(axis=0))
    chosen = np.concatenate([np.argsort(-apart[:CELLS], kind="stable")[:telling], np.arange(CELLS, size)])
    column = np.full(size, -1)
    column[chosen] = np.arange(len(chosen))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                row, feature = features(*flat_bytes(part.column(1)))
                marks, own = np.zeros((part.num_rows, len(chosen)), bool), column[feature]
                marks[row[own >= 0], own[own >= 0]] = True
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.tobytes() for x in np.packbits(marks, axis=1)], pa.binary())], ["good", "marks"])

    sample = known.mapInArrow(marked, "good int, marks binary").toArrow()
    marks = np.frombuffer(b"".join(sample["marks"].to_pylist()), np.uint8).reshape(len(sample), -1)
    odds[chosen], prior = _fit_logistic(np.unpackbits(marks, axis=1, count=len(chosen)).astype(np.float32), sample["good"].to_numpy())
    return odds, prior


def text_evidence(docs: DataFrame, odds: np.ndarray) -> DataFrame:
    """``doc_id, host, path`` and ``evidence``, the log-odds that the text gives for a good document."""
    model = docs.sparkSession.sparkContext.broadcast(odds)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 3):
                row, feature = features(*flat_bytes(part.column(3)))
                evidence = np.bincount(row, model.value[feature], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(evidence)], ["doc_id", "host", "path", "evidence"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("host").cast("string"), F.col("path").cast("string"), F.coalesce("text", F.lit("")).cast("binary"))
    return texts.mapInArrow(scored, "doc_id bigint, host string, path string, evidence double")


def _shrunk(good: F.Column, n: F.Column, weight: float, mean: F.Column) -> F.Column:
    """A group's share of good documents, drawn towards ``mean`` as if by ``weight`` more documents."""
    return (good + weight * mean) / (n + weight)


def _weight(groups: DataFrame, overall: float) -> float:
    """How many documents the prior is worth: few if groups differ by more than chance, many if they do not (method of moments)."""
    row = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * (F.col("good") / F.col("n") - overall) ** 2).alias("spread"),
    ).first()
    within = overall * (1 - overall)
    room = (row["n"] or 0) - (row["squares"] or 0) / (row["n"] or 1)
    if room <= 0 or within <= 0:
        return 10.0
    between = (row["spread"] - (row["groups"] - 1) * within) / room
    return float(np.clip(within / between - 1, 1.0, 1e4)) if between > 0 else 1e4


def judge_quality(docs: DataFrame, labels: DataFrame, keep: float = 0.5) -> DataFrame:
    """Probability that each document is good, from its text and its site.

    ``docs`` needs ``doc_id, text, host, path``; ``labels`` has ``doc_id`` and ``good`` for some of them. Other columns are ignored. Returns one row per
    document: ``doc_id, host, path, evidence, site`` (the site's estimated share of good documents), ``score`` and ``keep``.
    Null hosts and paths form groups of their own. Null texts count as empty. Without labels of both kinds the text
    gives no evidence and every site gets the same share.
    """
    odds, prior = train(docs, labels)
    scored = stored(text_evidence(docs, odds), "text-evidence")
    likely = 1 / (1 + F.exp(-(F.col("evidence") + prior)))
    paths = scored.groupBy("host", "path").agg(F.sum(likely).alias("good"), F.count("*").alias("n"))
    paths = stored(paths, "site-evidence")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = (total["good"] or 0.0) / (total["n"] or 1)
    of_host, of_path = _weight(hosts, overall), _weight(paths, overall)
    hosts = hosts.select(F.col("host").alias("_host"), F.col("good").alias("host_good"), F.col("n").alias("host_n"))
    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).select("_host", F.col("path").alias("_path"), "good", "n", "host_good", "host_n")
    judged = scored.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path")))
    # A document's own evidence counts once: its site tells only what the others there do.
    host = _shrunk(F.col("host_good") - likely, F.col("host_n") - 1, of_host, F.lit(overall))
    judged = judged.select("doc_id", "host", "path", "evidence", _shrunk(F.col("good") - likely, F.col("n") - 1, of_path, host).alias("site"))
    site = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("site")))
    # The text's constant was learned at the overall share, so the site adds how far it departs from that.
    usual = float(np.clip(overall, 1e-6, 1 - 1e-6))
    score = 1 / (1 + F.exp(-(F.col("evidence") + prior + F.log(site / (1 - site)) - float(np.log(usual / (1 - usual))))))
    return judged.withColumn("score", score).withColumn("keep", F.col("score") >= keep)
