"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

A document's fingerprint takes the majority of each bit over the hashes of
its word shingles. Two fingerprints at most ``max_distance`` bits apart always
share a value that lies within half that distance of both. So every
fingerprint emits all values within half the distance, and fingerprints that
meet on a value are linked.

Emitting 2,081 values per fingerprint for distance 4 would flood the shuffle.
A value is therefore dealt out by its leading bits: the fingerprint travels
once to each group of leading bits that one of its values can have, and the
values themselves are made, sorted and compared inside the group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components, smallest_connected
from shopstream.llm.storage import stored, without_ids
from shopstream.llm.text import word_blocks

BITS = 64
#: Fingerprints per group, which bounds a task's memory: each makes about 2,000 values of 8 bytes.
GROUP_ROWS = 2048

_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text: bit i is set if it is set in over half the shingles' XXH64 values.

    A-Z count as lower case; words lie between ASCII white space. A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    counts, total, tail = np.zeros((8, 256), np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for words in word_blocks(text.lower()):
        words = tail + words
        if len(words) >= shingle_words:
            joined = b" ".join(words)
            starts = np.zeros(len(words) + 1, np.int64)
            np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
            first, last = starts[: len(words) - shingle_words + 1].tolist(), (starts[shingle_words:] - 1).tolist()
            hashes = np.fromiter((digest(joined[i:j], seed) for i, j in zip(first, last)), np.uint64, len(first))
            cells = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256, dtype=np.int64)
            counts += np.bincount(cells.ravel(), minlength=2048).reshape(8, 256)
            total += len(hashes)
        tail = words[-(shingle_words - 1) :] if shingle_words > 1 else []
    if not total:
        return digest(b" ".join(tail), seed) if tail else 0
    ones = np.stack([counts[i] @ _BIT_OF_BYTE for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > total, axis=1).tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed bigint) of every row; a null text has fingerprint 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle_words) for x in batch.column(1)]
            signed = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return texts.mapInArrow(hashed, "doc_id bigint, fingerprint bigint")


def flips(bits: int, most: int) -> list[np.ndarray]:
    """Masks that flip exactly 0, 1, ... ``most`` of the lowest ``bits`` bits."""
    return [np.array([sum(1 << i for i in c) for c in combinations(range(bits), k)], np.uint64) for k in range(most + 1)]


def _codes(values: np.ndarray, bits: int) -> np.ndarray:
    """A ``bits`` bit code with code(a ^ b) = code(a) ^ code(b), which spreads even close values."""
    of_bit = np.random.default_rng(BITS).integers(0, 1 << 30, BITS) & ((1 << bits) - 1)
    out = np.zeros(len(values), np.int64)
    for i in range(BITS):
        out ^= np.where((values >> np.uint64(i)) & np.uint64(1), of_bit[i], 0)
    return out


def ball_links(prints: np.ndarray, lead: int, lead_bits: int, part: int, part_bits: int, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions whose fingerprints meet on a value with these leading bits and this code.

    Fingerprints that meet on one value are linked in a chain, not in all
    pairs: each lies within half the distance of the value, so any two of
    them are close enough, and the distance of every link is verified.
    """
    low_bits, half = BITS - lead_bits, max_distance // 2
    low = prints & np.uint64((1 << low_bits) - 1)
    top = (prints >> np.uint64(low_bits)) if lead_bits else np.zeros_like(prints)
    away = np.bitwise_count(top ^ np.uint64(lead))
    masks = flips(low_bits, half)
    code = _codes(low, part_bits)
    values, owners = [], []
    for used in range(half + 1):
        rows = np.flatnonzero(away == used)
        allowed = np.concatenate(masks[: half - used + 1])
        mask_code = _codes(allowed, part_bits)
        for c in np.unique(code[rows]):
            own, own_masks = rows[code[rows] == c], allowed[mask_code == (part ^ c)]
            values.append((low[own][:, None] ^ own_masks).ravel())
            owners.append(np.repeat(own, len(own_masks)))
    value, owner = np.concatenate(values), np.concatenate(owners)
    order = np.argsort(value)
    value, owner = value[order], owner[order]
    meet = np.flatnonzero(value[1:] == value[:-1])
    a, b = owner[meet], owner[meet + 1]
    pairs = np.unique(np.minimum(a, b) * len(prints) + np.maximum(a, b))
    a, b = pairs // len(prints), pairs % len(prints)
    near = np.bitwise_count(prints[a] ^ prints[b]) <= max_distance
    return a[near], b[near]


def similar_fingerprints(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links between distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` has ``fingerprint`` (distinct) and ``node`` (a bigint naming it).
    Returns ``node, low``: enough links to connect all that are close, fewer than all pairs.

    Groups grow in number with the table, not in size. Where many fingerprints
    share their leading bits, as in a large group of near copies, their values
    are dealt out further by a code that differs even between close values.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: half of it is the radius around each fingerprint")
    lead_bits = max(0, min(24, math.ceil(math.log2(max(1, prints.count()) / GROUP_ROWS))))
    low_bits = BITS - lead_bits
    lead = F.shiftrightunsigned("fingerprint", low_bits) if lead_bits else F.lit(0).cast("bigint")
    near = np.concatenate(flips(lead_bits, min(lead_bits, max_distance // 2))).astype(np.int64).tolist()
    away = F.bit_count("near")
    # A group also takes values from fingerprints with other leading bits, and may have none of its own.
    made = F.element_at(F.lit([sum(math.comb(low_bits, k) for k in range(max_distance // 2 - used + 1)) for used in range(max_distance // 2 + 1)]), away + 1)
    most = 2 * GROUP_ROWS * sum(math.comb(BITS, k) for k in range(max_distance // 2 + 1))
    sizes = (
        prints.groupBy(lead.alias("own")).agg(F.count("*").alias("n"))
        .withColumn("near", F.explode(F.lit(near)))
        .groupBy(F.col("own").bitwiseXOR(F.col("near").cast("bigint")).alias("lead"))
        .agg(F.greatest(F.lit(0), F.ceil(F.log2(F.sum(F.col("n") * made) / most))).cast("int").alias("part_bits"))
    )
    sent = (
        prints.withColumn("near", F.explode(F.lit(near)))
        .select("node", "fingerprint", lead.bitwiseXOR(F.col("near").cast("bigint")).alias("lead"))
        .join(sizes, "lead")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.expr("shiftleft(1, part_bits) - 1"))))
    )

    def linked(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        nodes = group["node"].to_numpy()
        values = group["fingerprint"].to_numpy().view(np.uint64)
        first = {c: group[c][0].as_py() for c in ("lead", "part", "part_bits")}
        a, b = ball_links(values, first["lead"], lead_bits, first["part"], first["part_bits"], max_distance)
        root = smallest_connected(len(nodes), a, b)
        moved = root != np.arange(len(nodes))
        return pa.table({"node": nodes[moved], "low": nodes[root[moved]]})

    return sent.groupBy("lead", "part").applyInArrow(linked, "node bigint, low bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable. Documents without
    words share fingerprint 0. Rows with a null ``doc_id`` are returned but name
    no group unless all of a fingerprint's rows lack one. An empty table gives no rows.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    known = distinct.where("node is not null")
    groups = connected_components(similar_fingerprints(known, max_distance))
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group; all columns stay as they are."""
    return without_ids(docs, near_duplicates(docs, shingle_words, max_distance).where("doc_id <> component_id"))
