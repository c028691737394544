"""Find benchmark items inside documents.

A document is searched with windows as long as each benchmark item, or as a
whole where it is shorter than the item. Windows and items are compared in three steps, each cheaper than the next: enough
shingles that occur in the benchmark at all, a SimHash within ``radius`` bits,
and last the exact similarity of the shingles weighted by how often they occur.

The SimHash index splits the 64 bits into four blocks. Fingerprints within
the radius must differ by no more than a quarter of it in one block, so a table
of the items near each block value finds every one of them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import without_ids
from shopstream.llm.text import flat_bytes, slices, word_bounds

#: Items searched for in one pass over the documents; their index takes about 35 MB.
ITEMS_PER_PASS = 1024
_BLOCKS = 4

_WORD = np.zeros(256, bool)
_WORD[ord("0") : ord("9") + 1] = True
_WORD[ord("a") : ord("z") + 1] = True
_WORD[128:] = True
_VALUE = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial hashes, so that each can vote in a SimHash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingles(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words, and the first hash of each text (one entry more than texts).

    Words are runs of letters and digits; the texts must be in lower case.
    """
    starts, ends, row = word_bounds(data, _WORD, bounds)
    powers, back = _powers(_STEP, len(data)), _powers(_BACK, len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * powers, out=total[1:])
    word = _mixed((total[ends] - total[starts]) * back[starts])
    n = max(0, len(word) - words + 1)
    sums = np.zeros(n, np.uint64)
    for i, power in enumerate(_powers(_STEP, words)):
        sums += word[i : i + n] * power
    whole = row[:n] == row[len(row) - n :]
    return _mixed(sums[whole]), np.searchsorted(row[:n][whole], np.arange(len(bounds)))


def _running_bits(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    out = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=out[1:])
    return out


def _simhashes(running: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    ones = running[starts + n] - running[starts]
    return np.packbits(2 * ones > n, axis=1, bitorder="little").view(np.uint64).ravel()


@dataclass(frozen=True)
class BenchmarkIndex:
    """Items with their shingles and the table of items near each block value."""

    items: list[int]
    shingles: list[Counter]
    lengths: np.ndarray  # shingles per item
    prints: np.ndarray
    near: np.ndarray  # blocks x 65536 x items, one bit each
    known: np.ndarray  # sorted hashes of all shingles
    maybe: np.ndarray  # by the top 20 bits of a hash: whether a known one has them


def index_items(items: list[int], texts: list[bytes], words: int, radius: int) -> BenchmarkIndex | None:
    """Index items of at least ``words`` words; None if there are none."""
    hashes, first = shingles(*flat_bytes(pa.array(texts, pa.binary())), words)
    kept = [i for i in range(len(items)) if first[i + 1] > first[i]]
    if not kept:
        return None
    own = [hashes[first[i] : first[i + 1]] for i in kept]
    prints = np.concatenate([_simhashes(_running_bits(h), np.array([0]), len(h)) for h in own])
    values = np.arange(1 << 16, dtype=np.uint16)[:, None]
    near = np.stack([np.packbits(np.bitwise_count(values ^ block) <= radius // _BLOCKS, axis=1) for block in prints.view(np.uint16).reshape(-1, _BLOCKS).T])
    known = np.unique(np.concatenate(own))
    maybe = np.zeros(1 << 20, bool)
    maybe[known >> np.uint64(44)] = True
    return BenchmarkIndex([items[i] for i in kept], [Counter(h.tolist()) for h in own], np.array([len(h) for h in own]), prints, near, known, maybe)


def short_items(items: list[int], texts: list[bytes], words: int) -> dict[int, dict[int, list[int]]]:
    """Items of fewer than ``words`` words: by their number of words, the hash of the whole sequence and the items that it stands for."""
    found: dict[int, dict[int, list[int]]] = {}
    data, bounds = flat_bytes(pa.array(texts, pa.binary()))
    for n in range(1, words):
        hashes, first = shingles(data, bounds, n)
        # A single run of n words is the whole item.
        for i in np.flatnonzero(np.diff(first) == 1).tolist():
            found.setdefault(n, {}).setdefault(int(hashes[first[i]]), []).append(items[i])
    return found


def exact_matches(data: np.ndarray, bounds: np.ndarray, short: dict[int, dict[int, list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Text, item and first word of each short item's first occurrence in a text."""
    for n, by_hash in short.items():
        hashes, first = shingles(data, bounds, n)
        at = np.flatnonzero(np.isin(hashes, np.array(list(by_hash), np.uint64)))
        row = np.searchsorted(first, at, side="right") - 1
        _, once = np.unique(np.stack([row.astype(np.uint64), hashes[at]]), axis=1, return_index=True)
        for r, place in zip(row[once].tolist(), at[once].tolist()):
            yield from ((r, item, place - int(first[r])) for item in by_hash[int(hashes[place])])


def matches(hashes: np.ndarray, hit: np.ndarray, index: BenchmarkIndex, radius: int, similarity: float) -> dict[int, tuple[float, int]]:
    """Items found in one document: position in the index to best similarity and the window's first word."""
    found: dict[int, tuple[float, int]] = {}
    at, longest = np.flatnonzero(hit), index.lengths.max()
    begin, end = max(0, at[0] - longest), at[-1] + 1 + longest
    hashes, hits = hashes[begin:end], np.concatenate([[0], np.cumsum(hit[begin:end])])
    running = _running_bits(hashes)
    for n in np.unique(index.lengths):
        size = min(n, len(hashes))
        # Sets of n and m shingles with similarity s share (n + m)s / (1 + s) of them.
        least = math.ceil((n + size) * similarity / (1 + similarity) - 1e-9)
        starts = np.flatnonzero(hits[size:] - hits[:-size] >= least)
        if not len(starts):
            continue
        prints = _simhashes(running, starts, size)
        blocks = prints.view(np.uint16).reshape(-1, _BLOCKS)
        near = index.near[0][blocks[:, 0]]
        for i in range(1, _BLOCKS):
            near = near | index.near[i][blocks[:, i]]
        window, item = np.nonzero(np.unpackbits(near, axis=1, count=len(index.items)))
        close = (index.lengths[item] == n) & (np.bitwise_count(prints[window] ^ index.prints[item]) <= radius)
        for w, i in zip(window[close].tolist(), item[close].tolist()):
            if found.get(i, (0,))[0] == 1:
                continue
            own, s = Counter(hashes[starts[w] : starts[w] + size].tolist()), index.shingles[i]
            shared = (own & s).total()
            value = shared / (n + size - shared)
            if value >= similarity and value > found.get(i, (0,))[0]:
                found[i] = value, int(begin + starts[w])
    return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8, radius: int = 19) -> DataFrame:
    """Benchmark items that occur in documents: ``doc_id, item_id, similarity, first_word``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns
    are ignored. One row for each item found in a row of ``docs``, at its most
    similar place. Letter case, punctuation and spacing do not count. Null and empty
    texts match nothing. Items of fewer than ``words`` words have no shingle to compare, so only
    the exact sequence of their words counts. Repeated items are each reported.

    The benchmark is searched for in blocks of about 1,024 items, one pass over the documents each.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint").alias("item_id"), F.lower("text").cast("binary").alias("text"))
    blocks = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    schema = "doc_id bigint, item_id bigint, similarity double, first_word bigint"
    texts = docs.where("text is not null").select(F.col("doc_id").cast("bigint"), F.lower("text").cast("binary"))
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        listed = table["item_id"].to_pylist(), table["text"].to_pylist()
        index, short = index_items(*listed, words, radius), short_items(*listed, words)
        if index is None and not short:
            continue
        sent = spark.sparkContext.broadcast((index, short))

        def searched(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index, short = sent.value
            for batch in batches:
                rows = []
                for part in slices(batch, 1):
                    ids = part.column(0)
                    data, bounds = flat_bytes(part.column(1))
                    rows += [(ids[row].as_py(), item, 1.0, word) for row, item, word in exact_matches(data, bounds, short)]
                    if index is None:
                        continue
                    hashes, first = shingles(data, bounds, words)
                    hit = index.maybe[hashes >> np.uint64(44)]
                    at = np.flatnonzero(hit)
                    hit[at] = np.isin(hashes[at], index.known)
                    for row in np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit)])[first])).tolist():
                        own = slice(first[row], first[row + 1])
                        for i, (value, word) in matches(hashes[own], hit[own], index, radius, similarity).items():
                            rows.append((ids[row].as_py(), index.items[i], value, word))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.int64()))], ["doc_id", "item_id", "similarity", "first_word"])

        found = found.unionByName(texts.mapInArrow(searched, schema))
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents that hold a benchmark item; all columns stay as they are."""
    return without_ids(docs, find_benchmark_items(docs, benchmark))
