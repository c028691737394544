"""Align the tokens of two tokenizers over the same texts.

Two vocabularies cut a text at different places. Where both end a token at the same byte, a group
ends: its tokens on one side say the same as those on the other.

Which token covers which byte is a sparse matrix with a row per token. The product of one
side's matrix with the other's transpose has an entry for every two tokens that overlap, namely
the number of bytes they share. In the same way the tokens' groups
give the pairs of tokens that share a group.

No token of either vocabulary reaches across a single space between two words, so a block of texts aligns each
distinct word once and sums over its occurrences, which again is a product with a sparse matrix.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored
from shopstream.llm.text import slices

WORD_END = re.compile(r"(?<=\S) (?=\S)")
#: Bytes of text that one block holds, unless a single text is longer.
BLOCK_BYTES = 2 << 20
#: A block becomes one row of several megabytes, so few may share a file.
BLOCKS_PER_FILE = 8
#: Words encoded in one call, as the library keeps much more than the ids until it returns.
WORDS_AT_ONCE = 2000
#: Entries that a matrix product expands at once, and bytes of words aligned at once.
PRODUCT_ENTRIES = 1 << 18


@dataclass(frozen=True)
class Csr:
    """A sparse matrix: row i has entries in ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, columns: int) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        return Csr(_starts(np.bincount(self.columns, minlength=columns)), self.rows()[order])


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def row_product(a: Csr, b: Csr) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Entries (row, column, value) of ``a`` times ``b``, row by row (Gustavson), in parts. All given entries count as one.

    A row of the product is the sum of those rows of ``b`` that the row of ``a`` names.
    """
    sizes = np.diff(b.starts)[a.columns]
    work = _starts(sizes)[a.starts]
    first = 0
    while first < len(a.starts) - 1:
        last = max(first + 1, int(np.searchsorted(work, work[first] + PRODUCT_ENTRIES, side="right")) - 1)
        named = slice(a.starts[first], a.starts[last])
        size, begin = sizes[named], b.starts[a.columns[named]]
        row = np.repeat(np.repeat(np.arange(first, last), np.diff(a.starts[first : last + 1])), size)
        column = b.columns[np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)]
        if len(row):
            step = np.diff(row) * (1 << 40) + np.diff(column)
            if (step < 0).any():
                order = np.lexsort((column, row))
                row, column = row[order], column[order]
                step = np.diff(row) * (1 << 40) + np.diff(column)
            new = np.flatnonzero(np.concatenate([[True], step != 0]))
            yield row[new], column[new], np.diff(np.append(new, len(row)))
        first = last


def byte_matrix(lengths: np.ndarray) -> Csr:
    """Which bytes each token covers, for tokens of these lengths one after the other."""
    starts = _starts(lengths)
    return Csr(starts, np.arange(starts[-1]))


class ByteLevelTokens:
    """A byte-level vocabulary of the tokenizers library. Texts start with a space."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as letters from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(printable))
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
        added = {x["id"] for x in json.loads(vocabulary)["added_tokens"]}
        self.pieces = [b""] * self.tokenizer.get_vocab_size()
        for piece, i in self.tokenizer.get_vocab().items():
            self.pieces[i] = piece.encode() if i in added else bytes(byte_of[c] for c in piece)
        self.lengths = np.array([len(p) for p in self.pieces])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each word has."""
        # Plain words go as one text, which takes half as long. White space at a word's edge could join with the next one's.
        plain = [bool(w) and not w[0].isspace() and not w[-1].isspace() for w in words]
        joined = [" " + " ".join([w for w, p in zip(words, plain) if p])] if any(plain) else []
        apart = self.tokenizer.encode_batch_fast(joined + [f" {w}" for w, p in zip(words, plain) if not p], add_special_tokens=False)
        ids = [np.array(x.ids, np.int32) for x in apart]
        sizes, own = np.zeros(len(words), np.int64), np.array(plain, bool)
        if joined:
            ends = np.cumsum(self.lengths[ids[0]])
            word_ends = np.cumsum([len(w.encode()) + 1 for w, p in zip(words, plain) if p])
            sizes[own] = np.diff(np.searchsorted(ends, word_ends, side="right"), prepend=0)
        sizes[~own] = [len(x) for x in ids[len(joined) :]]
        # Back into the order of the words.
        place = np.concatenate([np.repeat(np.flatnonzero(own), sizes[own]), np.repeat(np.flatnonzero(~own), sizes[~own])])
        return np.concatenate(ids)[np.argsort(place, kind="stable")], sizes


class PieceTokens:
    """A sentencepiece vocabulary, which puts a space before each text by itself."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.lengths = np.array([len(p) for p in self.pieces])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.model.encode(words, num_threads=1)
        sizes = np.array([len(x) for x in ids])
        return np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum()), sizes


class Aligner:
    """Both tokenizers with what is known of each token."""

    def __init__(self, a: str, b: bytes):
        self.a, self.b = ByteLevelTokens(a), PieceTokens(b)
        # A token's id as text with the sign behind it: inside a side, at the end of the first side, at the end of the group.
        largest = max(len(self.a.pieces), len(self.b.pieces))
        self.names = np.array([f"{i}{sign}".encode() for sign in ",|;" for i in range(largest)], object).reshape(3, largest)


@lru_cache(maxsize=1)
def aligner(a: str, b: bytes) -> Aligner:
    """The worker process's tokenizers, kept from task to task."""
    return Aligner(a, b)


@dataclass(frozen=True)
class Alignment:
    """Words one after the other, aligned.

    ``words`` are the positions of those whose tokens give back the word with its space, on both sides; everything else counts only these. ``ids`` and
    ``word_of`` have one array for each side, with an entry per token, as has ``group_of``. ``links`` are pairs of overlapping tokens, with the bytes
    they share, and ``shared`` counts for each word the pairs that share a group.
    """

    words: np.ndarray
    ids: tuple[np.ndarray, np.ndarray]
    word_of: tuple[np.ndarray, np.ndarray]
    group_of: tuple[np.ndarray, np.ndarray]
    links: tuple[np.ndarray, np.ndarray, np.ndarray]
    shared: np.ndarray


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """How many words each text has, and all words one after the other."""
    sizes, parts = [], []
    for first in range(0, len(texts), 200):
        words = [WORD_END.split(t) if t else [] for t in texts.slice(first, 200).to_pylist()]
        sizes += map(len, words)
        parts.append(pa.array(list(chain.from_iterable(words)), pa.string()).dictionary_encode())
    return np.array(sizes, np.int64), pa.chunked_array(parts, parts[0].type).unify_dictionaries().combine_chunks()


def given_back(texts: list[bytes], ids: np.ndarray, sizes: np.ndarray, pieces: list[bytes]) -> np.ndarray:
    """Which texts their tokens give back byte for byte."""
    parts, bounds = [pieces[i] for i in ids.tolist()], _starts(sizes).tolist()
    return np.array([b"".join(parts[i:j]) == text for text, i, j in zip(texts, bounds, bounds[1:])], bool)


def align(words: list[str], tokens: Aligner) -> Alignment:
    sides, none = (tokens.a, tokens.b), np.zeros(0, np.int64)
    kept, ids, sizes = [none], ([none], [none]), ([none], [none])
    for at in range(0, len(words), WORDS_AT_ONCE):
        some = words[at : at + WORDS_AT_ONCE]
        texts = [b" " + w.encode() for w in some]
        encoded = [side.encode(some) for side in sides]
        whole = given_back(texts, *encoded[0], sides[0].pieces) & given_back(texts, *encoded[1], sides[1].pieces)
        kept.append(at + np.flatnonzero(whole))
        for side, (own, size) in enumerate(encoded):
            ids[side].append(own[np.repeat(whole, size)])
            sizes[side].append(size[whole])
    kept, ids, sizes = np.concatenate(kept), [np.concatenate(x).astype(np.int64) for x in ids], [np.concatenate(x) for x in sizes]
    word_of, first = [np.repeat(np.arange(len(kept)), x) for x in sizes], [_starts(x) for x in sizes]
    size = _starts([len(words[i]) for i in kept])
    group_of, links, shared, groups, at = ([], []), [], np.zeros(len(kept), np.int64), 0, 0
    while at < len(kept):
        end = max(at + 1, int(np.searchsorted(size, size[at] + PRODUCT_ENTRIES, side="right")) - 1)
        begin = [starts[at] for starts in first]
        lengths = [side.lengths[i[x[at] : x[end]]] for side, i, x in zip(sides, ids, first)]
        ends = [np.cumsum(x) for x in lengths]
        cuts = np.intersect1d(*ends, assume_unique=True)
        a, b = map(byte_matrix, lengths)
        for x, y, value in row_product(a, b.transposed(int(ends[1][-1]))):
            links.append((x + begin[0], y + begin[1], value))
        own = [np.searchsorted(cuts, x) for x in ends]
        a, b = (Csr(np.arange(len(g) + 1), g) for g in own)
        for x, _, _ in row_product(a, b.transposed(len(cuts))):
            shared += np.bincount(word_of[0][x + begin[0]], minlength=len(kept))
        for all_groups, g in zip(group_of, own):
            all_groups.append(g + groups)
        groups, at = groups + len(cuts), end
    return Alignment(
        kept, tuple(ids), tuple(word_of), tuple(np.concatenate([none, *g]) for g in group_of),
        tuple(np.concatenate([none, *x]) for x in zip(*links)) or (none,) * 3, shared,
    )


def group_texts(found: Alignment, names: np.ndarray) -> list[bytes]:
    """Each word's groups as ``a1,a2|b1;a3|b2;``: the ids of one side, then those of the other."""
    key = np.concatenate([2 * found.group_of[0], 2 * found.group_of[1] + 1])
    order = np.argsort(key, kind="stable")
    key, ids, word = key[order], np.concatenate(found.ids)[order], np.concatenate(found.word_of)[order]
    last = np.append(np.diff(key) != 0, True)
    texts = names[np.where(last, 1 + key % 2, 0), ids].tolist()
    bounds = np.searchsorted(word, np.arange(len(found.words) + 1)).tolist()
    return [b"".join(texts[i:j]) for i, j in zip(bounds, bounds[1:])]


def align_texts(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Compare how two vocabularies cut each text, and how usual each pair of overlapping tokens is in the whole table.

    ``docs`` needs ``doc_id, text``; other columns are ignored. ``byte_level_file`` is a JSON vocabulary of the tokenizers library (A), ``piece_file``
    a sentencepiece model (B). Every text is read with a space before it and without special tokens. Returns one row per input row: ``doc_id``, ``n_a`` and
    ``n_b`` tokens, ``n_groups``, ``n_links`` (overlapping pairs), ``n_shared`` (pairs that share a group), ``n_best`` and ``count_sum``,
    and ``groups_sha256``. An id pair's count is the number of links in the whole table that join these two ids: ``count_sum`` adds it up over
    the text's links, and ``n_best`` counts the links whose count is the highest for their B id. The checksum is taken over the groups
    as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either side cannot give back byte for byte, has no tokens: zeros, and an empty checksum.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        a_file = file.read()
    with open(piece_file, "rb") as file:
        vocabularies = docs.sparkSession.sparkContext.broadcast((a_file, file.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, block = aligner(*vocabularies.value), TaskContext.get().partitionId() << 32
        for batch in (x for whole in batches for x in slices(whole, 1, BLOCK_BYTES)):
            sizes, flat = words_of(batch.column(1))
            found = align(flat.dictionary.to_pylist(), tokens)
            # Texts with a word that cannot be given back have no tokens.
            place = np.full(len(flat.dictionary), -1)
            place[found.words] = np.arange(len(found.words))
            word, text_of = place[flat.indices.to_numpy(zero_copy_only=False)], np.repeat(np.arange(len(sizes)), sizes)
            whole = np.bincount(text_of[word < 0], minlength=len(sizes)) == 0
            word, sizes = word[whole[text_of]], np.where(whole, sizes, 0)
            used = Csr(_starts(sizes), word)
            times = np.bincount(word, minlength=len(found.words))
            n, link_word = len(found.words), found.word_of[0][found.links[0]]
            groups = np.bincount(found.word_of[0][np.flatnonzero(np.diff(found.group_of[0], append=-1))], minlength=n)
            facts = [np.bincount(w, minlength=n) for w in (*found.word_of, link_word)]
            facts = np.stack([*facts[:2], groups, facts[2], found.shared])
            names, digests = group_texts(found, tokens.names), []
            for first, last in zip(used.starts.tolist(), used.starts[1:].tolist()):
                text = b"".join([names[w] for w in word[first:last].tolist()])
                digests.append(hashlib.sha256(text[:-1]).hexdigest() if text else "")
            pairs, pair_of = np.unique(found.ids[0][found.links[0]] << 32 | found.ids[1][found.links[1]], return_inverse=True)
            count = np.bincount(pair_of, times[link_word], len(pairs)).astype(np.int64)
            # Sizes take less room than places, as most are small.
            arrays = [np.stack([_text_sums(used, x) for x in facts], axis=1).ravel(), *(x.astype(np.int32) for x in (sizes, word, facts[3], pair_of))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([digests]), *(pa.array([x.tobytes()], pa.binary()) for x in arrays), pa.array([pairs]), pa.array([count])],
                ["block", "doc_ids", "digests", "facts", "text_sizes", "words", "word_sizes", "links", "pairs", "counts"],
            )
            block += 1

    schema = "block bigint, doc_ids array<bigint>, digests array<string>, facts binary, text_sizes binary, words binary, word_sizes binary, links binary, pairs array<bigint>, counts array<bigint>"
    blocks = stored(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(aligned, schema), "alignments", BLOCKS_PER_FILE)
    counted = blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("x")).groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.counts").alias("count"))
    counted = stored(counted.where("count > 0"), "pair-counts")
    right = F.col("pair").bitwiseAND((1 << 32) - 1)
    highest = counted.groupBy(right.alias("b")).agg(F.max("count").alias("highest"))
    usual = counted.withColumn("b", right).join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    told = blocks.select(F.col("block").alias("told"), F.explode("pairs").alias("pair")).join(usual, "pair")

    def summed(block: pa.Table, usual: pa.Table) -> pa.Table:
        keys = block["pairs"].combine_chunks().flatten().to_numpy()
        row = block.drop_columns(["pairs"]).to_pylist()[0]
        per_pair = np.zeros((2, len(keys)), np.int64)
        per_pair[:, np.searchsorted(keys, usual["pair"].to_numpy())] = usual["best"].to_numpy(), usual["count"].to_numpy()
        links = Csr(_starts(np.frombuffer(row["word_sizes"], np.int32)), np.frombuffer(row["links"], np.int32))
        texts = Csr(_starts(np.frombuffer(row["text_sizes"], np.int32)), np.frombuffer(row["words"], np.int32))
        facts = np.frombuffer(row["facts"], np.int64).reshape(-1, 5)
        sums = [_text_sums(texts, _text_sums(links, x)) for x in per_pair]
        return pa.table([pa.array(row["doc_ids"], pa.int64()), *facts.T, *sums, pa.array(row["digests"], pa.string())], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_shared", "n_best", "count_sum", "groups_sha256"]
    result = ", ".join(f"{x} bigint" for x in names[:-1]) + ", groups_sha256 string"
    sent = blocks.drop("counts")
    return sent.groupBy("block").cogroup(told.groupBy("told")).applyInArrow(summed, result)


def _text_sums(matrix: Csr, values: np.ndarray) -> np.ndarray:
    """The matrix times a vector: for each row, the sum of the values that it names."""
    total = np.concatenate([[0], np.cumsum(values[matrix.columns])])
    return total[matrix.starts[1:]] - total[matrix.starts[:-1]]
