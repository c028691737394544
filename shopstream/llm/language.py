"""Language identification that allows for several languages in one document.

Every learned language is a table of letter 3-gram frequencies. A document is
seen as a mixture: expectation-maximisation estimates which share of its words
each language explains, and a language stays in the set only if it raises
the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.text import flat_bytes, slices

#: 3-grams are hashed into so many cells, which bounds the model: cells x languages.
CELLS = 1 << 16
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER[128:] = True
_SHOWN = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_share: np.ndarray  # languages x CELLS


def _lower(text: str) -> F.Column:
    """Lower-case UTF-8 with a closing space, so that words of neighbouring texts stay apart."""
    return F.concat(F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")).cast("binary")


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of the 3-gram around each letter, the letters' places, and which letters begin a word."""
    at = np.flatnonzero(_LETTER[data])
    before, after = _SHOWN[data[at - 1]], _SHOWN[data[at + 1]]
    code = before | _SHOWN[data[at]] << np.uint32(8) | after << np.uint32(16)
    return (code * np.uint32(2654435761)) >> np.uint32(16), at, np.flatnonzero(before == 32)


def train(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows that have both.

    Every task counts its own documents, Spark adds the counts, and the
    driver receives at most one count per cell and language. Without labelled
    text the model knows no language.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, 1):
                data, bounds = flat_bytes(part.column(1))
                cell, at, _ = _grams(data)
                names = part.column(0).dictionary_encode()
                lang = names.indices.to_numpy()[np.searchsorted(bounds, at, side="right") - 1]
                found = np.bincount(lang.astype(np.int64) * CELLS + cell, minlength=len(names.dictionary) * CELLS)
                for name, row in zip(names.dictionary.to_pylist(), found.reshape(-1, CELLS)):
                    counts[name] = counts.get(name, 0) + row
        for name, row in counts.items():
            cell = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cell), pa.string()), pa.array(cell), pa.array(row[cell])], ["lang", "cell", "n"])

    labelled = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string"), _lower("text"))
    grams = labelled.mapInArrow(counted, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(grams["lang"].to_pylist()))
    counts = np.zeros((CELLS, len(languages)))
    column = {name: i for i, name in enumerate(languages)}
    counts[grams["cell"].to_numpy(), [column[x] for x in grams["lang"].to_pylist()]] = grams["n"].to_numpy()
    share = np.log((counts + smoothing) / (counts.sum(0) + smoothing * CELLS)).astype(np.float32)
    return LanguageModel(languages, np.ascontiguousarray(share.T))


def _fit(like: np.ndarray, words: np.ndarray, share: np.ndarray, rounds: int, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of each document's language shares from a first guess, and the log-likelihood they reach.

    ``like`` has a row per language and a column per word, ``share`` a row per language and a column per document.
    A language with share 0 stays out.
    """
    first = np.cumsum(words) - words
    allowed = share > 0
    for _ in range(rounds):
        part = [x * np.repeat(s, words) for x, s in zip(like, share)]
        total = sum(part)
        count = np.stack([np.add.reduceat(x / total, first) for x in part])
        share = ((count + prior * allowed) / (words + prior * allowed.sum(0))).astype(np.float32)
    return share, np.add.reduceat(np.log(sum(x * np.repeat(s, words) for x, s in zip(like, share))), first)


def mixtures(data: np.ndarray, bounds: np.ndarray, model: LanguageModel, rounds: int = 6, prior: float = 0.25, penalty: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Language shares per text (rows sum to 1, or to 0 for a text without words), and the rows that have words.

    The candidates are the one, two, ... languages with the largest shares. A further language is taken
    while the log-likelihood grows by more than ``penalty`` times one plus half the logarithm of the number of words.
    """
    languages = len(model.languages)
    shares = np.zeros((len(bounds) - 1, languages), np.float32)
    cell, at, begins = _grams(data)
    if not len(at) or not languages:
        return shares, np.zeros(0, np.int64)
    like = np.stack([np.add.reduceat(column[cell], begins) for column in model.log_share])
    # One odd word, such as a name, is never more than weak evidence against a language.
    like = np.maximum(np.exp(like - like.max(0)), np.float32(1e-4))
    rows, first, words = np.unique(np.searchsorted(bounds, at[begins], side="right") - 1, return_index=True, return_counts=True)
    alone = np.stack([np.add.reduceat(np.log(x), first) for x in like])
    cost = penalty * (0.5 * np.log(words) + 1)
    best, value = np.zeros((languages, len(rows)), np.float32), alone.max(0)
    best[alone.argmax(0), np.arange(len(rows))] = 1
    # No mixture has a log-likelihood above 0, so many documents need no closer look.
    open_ = np.flatnonzero(value + cost < 0)
    full = None
    for k in range(2, languages + 1):
        if not len(open_):
            break
        chosen = np.zeros(len(rows), bool)
        chosen[open_] = True
        own = like[:, np.repeat(chosen, words)]
        if full is None:
            full = np.zeros_like(best)
            full[:, open_], _ = _fit(own, words[open_], np.full((languages, len(open_)), 1 / languages, np.float32), rounds, prior)
            rank = np.argsort(np.argsort(-full, axis=0, kind="stable"), axis=0)
        guess = np.where(rank[:, open_] < k, full[:, open_], 0)
        share, likelihood = _fit(own, words[open_], (guess / guess.sum(0)).astype(np.float32), rounds // 2, prior)
        likelihood -= (k - 1) * cost[open_]
        better = likelihood > value[open_]
        open_ = open_[better]
        best[:, open_], value[open_] = share[:, better], likelihood[better]
    shares[rows] = best.T
    return shares, rows


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to ``doc_id`` of every row.

    ``lang_pred`` is the language with the largest share of the words (ties:
    first by name), ``score`` that share, ``languages`` the chosen set. A null
    text, a text without a letter and any text under an empty model get ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*sent.value.languages, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, 2):
                shares, rows = mixtures(*flat_bytes(part.column(2)), sent.value)
                known = np.zeros(part.num_rows, bool)
                known[rows] = True
                known &= part.column(1).to_numpy(zero_copy_only=False)
                best = np.where(known, shares.argmax(1) if shares.shape[1] else 0, len(names) - 1)
                score = np.where(known, shares.max(1, initial=0), 0).astype(np.float64)
                chosen = [names[:-1][x > 0].tolist() if k else [] for x, k in zip(shares, known)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1)), pa.array(chosen, pa.list_(pa.string()))],
                    ["doc_id", "lang_pred", "score", "languages"],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.col("doc_id").cast("bigint"), letters.alias("letters"), _lower("text").alias("text"))
    return texts.mapInArrow(judged, "doc_id bigint, lang_pred string, score double, languages array<string>")
