"""Filter URLs by site rules, and by a character model where no rule fits.

The rules' own verdicts are the examples: one variable-order Markov model learns the
accepted URLs, another the rejected ones. A URL without a rule is judged by the difference of
its log-likelihood per character, against a limit set on URLs that the models did not see.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.text import flat_bytes, slices

#: Characters of context at most.
ORDER = 4
#: Contexts and their next characters are hashed into so many cells, which bounds the models.
CELLS = 1 << 19
_STEP, _END = np.uint64(0x9E3779B97F4A7C15), "\n"
_SCORES = np.linspace(-4, 4, 801)

Rule = tuple[str, str, str]


def split_url(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for a null or a URL without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), upper, upper.lower()), part(2)


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest fitting rule to a table with ``host`` and ``path``; null where none fits.

    A rule is ``(verdict, host, path)``. It fits its host and all subdomains where the URL's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path))
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return urls.withColumn("_found", found).withColumn("rule", F.col("_found.rule")).withColumn("verdict", F.col("_found.verdict")).drop("_found")


def _characters(url: str) -> F.Column:
    """A URL in lower case after a run of start marks, closed by an end mark."""
    return F.concat(F.lit(_END * ORDER), F.lower(F.coalesce(url, F.lit(""))), F.lit(_END)).cast("binary")


def _cells(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Places of the characters to predict, and for 0 to ``ORDER`` characters of context the cells of context and continuation."""
    scored = np.ones(len(data), bool)
    for i in range(ORDER):
        scored[bounds[:-1] + i] = False
    at = np.flatnonzero(scored)
    context, contexts, grams = np.full(len(at), 1, np.uint64), [], []
    for n in range(ORDER + 1):
        if n:
            context = (context ^ data[at - n]) * _STEP
            context ^= context >> np.uint64(29)
        contexts.append((context >> np.uint64(20)).astype(np.int64) % CELLS)
        grams.append((((context ^ data[at] + np.uint64(256)) * _STEP) >> np.uint64(33)).astype(np.int64) % CELLS)
    return at, contexts, grams


def _ratios(data: np.ndarray, bounds: np.ndarray, context_counts: np.ndarray, gram_counts: np.ndarray, strength: float) -> np.ndarray:
    """Log-likelihood per character under the accepted model less that under the rejected one, for each URL."""
    at, contexts, grams = _cells(data, bounds)
    logs = []
    for kind in (0, 1):
        chance = np.full(len(at), 1 / 256)
        for context, gram in zip(contexts, grams):  # each longer context corrects the shorter one as far as it was seen
            chance = (gram_counts[kind, gram] + strength * chance) / (np.maximum(context_counts[kind, context], gram_counts[kind, gram]) + strength)
        logs.append(np.log(chance))
    first = np.searchsorted(at, bounds[:-1])
    return np.add.reduceat(logs[0] - logs[1], first) / np.diff(np.append(first, len(at)))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], strength: float = 2.0, held_out: int = 5) -> DataFrame:
    """Judge every URL: ``page_id, host, path, rule, verdict, score``.

    ``pages`` needs ``page_id, url``; other columns are ignored. ``verdict`` is the longest fitting rule's, else the models': ``allow`` where the
    score reaches the limit, else ``block``. ``score`` is positive for URLs like the accepted ones. All URLs with a rule's verdict teach
    the models, but for one in ``held_out`` (by a hash of the URL), on which the limit is set to give both kinds of error equal weight. Without examples
    of both kinds nothing can be told apart, and URLs without a rule are allowed with score 0. Null URLs are judged as empty ones.
    """
    host, path = split_url("url")
    rows = apply_rules(pages.select(F.col("page_id").cast("bigint"), host.alias("host"), path.alias("path"), _characters("url").alias("characters")), rules)
    known = rows.where("verdict is not null").select((F.col("verdict") == "block").cast("int").alias("kind"), "characters")
    seen = F.pmod(F.xxhash64("characters"), F.lit(held_out)) != 0

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2, CELLS), np.int64)
        for batch in batches:
            for part in slices(batch, 1):
                data, bounds = flat_bytes(part.column(1))
                at, *cells = _cells(data, bounds)
                blocked = part.column(0).to_numpy()[np.searchsorted(bounds, at, side="right") - 1] == 1
                for what, all_cells in enumerate(cells):
                    for cell in all_cells:
                        for kind, mine in enumerate((~blocked, blocked)):
                            counts[what, kind] += np.bincount(cell[mine], minlength=CELLS)
        what, kind, cell = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (what, kind, cell, counts[what, kind, cell])], ["what", "kind", "cell", "n"])

    schema = "what bigint, kind bigint, cell bigint, n bigint"
    table = known.where(seen).mapInArrow(counted, schema).groupBy("what", "kind", "cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, 2, CELLS), np.float32)
    counts[tuple(table[x].to_numpy() for x in ("what", "kind", "cell"))] = table["n"].to_numpy()
    both = bool(counts[1].any(axis=1).all())
    model = pages.sparkSession.sparkContext.broadcast(counts)

    def scores(column: pa.Array) -> np.ndarray:
        return _ratios(*flat_bytes(column), *model.value, strength) if both else np.zeros(len(column))

    limit = 0.0
    if both:

        def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((2, len(_SCORES) + 1), np.int64)
            for batch in batches:
                for part in slices(batch, 1):
                    np.add.at(found, (part.column(0).to_numpy(), np.searchsorted(_SCORES, scores(part.column(1)), side="right")), 1)
            kind, place = np.nonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (kind, place, found[kind, place])], ["kind", "place", "n"])

        tally = np.zeros((2, len(_SCORES) + 1))
        for row in known.where(~seen).mapInArrow(tried, "kind bigint, place bigint, n bigint").groupBy("kind", "place").agg(F.sum("n").alias("n")).collect():
            tally[row["kind"], row["place"]] = row["n"]
        below = np.cumsum(tally, axis=1)[:, :-1] / np.maximum(1, tally.sum(axis=1, keepdims=True))
        error = below[0] + 1 - below[1]
        limit = float(np.mean(_SCORES[error <= error.min() + 1e-12])) if tally.any(axis=1).all() else 0.0

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 5):
                yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(scores(part.column(5)))], ["page_id", "host", "path", "rule", "verdict", "score"])

    verdict = F.coalesce("verdict", F.when(F.col("score") >= limit, "allow").otherwise("block"))
    rows = rows.select("page_id", "host", "path", "rule", "verdict", "characters")
    return rows.mapInArrow(judged, "page_id bigint, host string, path string, rule string, verdict string, score double").withColumn("verdict", verdict)
