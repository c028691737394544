"""Token alignment against a plain reading, byte by byte, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.llm import alignment
from shopstream.llm.storage import stored

A_FILE, B_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
ODD = [
    None, "", " ", "  ", "\n", " a", "a ", "a  b", "a \n b", "\na", "a\n", "a　 b", "a 　b", "a　  b", "a\x1c b", "a\x85 b", "▁a", "é é", "it's We'LL",
    "<|endoftext|> <s> </s>", "﻿hi", "日本語 の テキスト", "🙂🙂 🙂", "a\tb\r\n\r\n  c", "x" * 5000, "\x00 \x01",
]


def plain_alignment(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    found = []
    for text in texts:
        ids_a, ids_b = a.encode(f" {text or ''}", add_special_tokens=False), b.encode(text or "")
        if not text or "".join(b.id_to_piece(i) for i in ids_b if not b.is_byte(i)).count("▁") != f" {text}".count(" "):
            found.append(None)
            continue
        ends = [[], []]
        for i in ids_a.ids:
            # Decoding may join bytes of one character; the byte-level letters stand for one byte each.
            ends[0].append(len(a.id_to_token(i)) + (ends[0][-1] if ends[0] else 0))
        for i in ids_b:
            size = 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
            ends[1].append(size + (ends[1][-1] if ends[1] else 0))
        found.append((ids_a.ids, ids_b, *ends))
    counts, out = Counter(), []
    for one in found:
        if one is None:
            out.append((0,) * 8 + ("",))
            continue
        ids_a, ids_b, ends_a, ends_b = one
        cuts = sorted(set(ends_a) & set(ends_b))
        groups, links = [([], []) for _ in cuts], []
        for side, (ids, ends) in enumerate(((ids_a, ends_a), (ids_b, ends_b))):
            for i, end in zip(ids, ends):
                groups[next(k for k, cut in enumerate(cuts) if end <= cut)][side].append(i)
        j = 0
        for i, end in enumerate(ends_a):
            start = ends_a[i - 1] if i else 0
            while j and (ends_b[j - 1] > start):
                j -= 1
            while j < len(ends_b) and (ends_b[j - 1] if j else 0) < end:
                if ends_b[j] > start:
                    links.append((ids_a[i], ids_b[j]))
                j += 1
        counts.update(links)
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((ids_a, ids_b, groups, links, hashlib.sha256(text.encode()).hexdigest()))
    highest = {}
    for (_, b_id), n in counts.items():
        highest[b_id] = max(n, highest.get(b_id, 0))
    for row in out:
        if len(row) == 9:
            yield row
        else:
            ids_a, ids_b, groups, links, digest = row
            shared = sum(len(x) * len(y) for x, y in groups)
            yield len(ids_a), len(ids_b), len(groups), len(links), shared, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest


def made_up_texts():
    draw = random.Random(6)
    letters = ["the", "ing", "Token", "é", "ß", "語", "1", "23", "'s", "-", ".", " ", " ", " ", " ", "  ", "\n", "\t", "🙂", " ", "x"]
    return ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(300)]


@pytest.mark.parametrize("size", [500, 8 << 20])
def test_alignment_matches_a_plain_reading(monkeypatch, spark, size):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", size)
    texts = ODD + made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id bigint, text string, pair int, block int")
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_texts(docs, A_FILE, B_FILE).collect()}
    expected = dict(enumerate(tuple(x)[-8:] if x[-1] else (0,) * 7 + ("",) for x in plain_alignment(texts)))
    assert {i: (texts[i], got[i], expected[i]) for i in expected if got[i] != expected[i]} == {}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id bigint, text string")
    rows = alignment.align_texts(docs, A_FILE, B_FILE).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in rows) == [(0, 1, 3), (1, 2, 5), (1, 2, 5)]
    assert alignment.align_texts(docs.limit(0), A_FILE, B_FILE).count() == 0


def test_row_product_matches_dense_matrices(monkeypatch):
    monkeypatch.setattr(alignment, "PRODUCT_ENTRIES", 7)
    draw = np.random.default_rng(8)
    a, b = draw.random((12, 9)) < 0.3, draw.random((9, 15)) < 0.3
    sparse = [alignment.Csr(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1]) for m in (a, b)]
    got = np.zeros((12, 15), int)
    for row, column, value in alignment.row_product(*sparse):
        got[row, column] += value
    assert (got == a.astype(int) @ b.astype(int)).all()


def test_few_blocks_share_a_file(monkeypatch, spark):
    tables = []
    monkeypatch.setattr(alignment, "stored", lambda *given: tables.append(stored(*given)) or tables[-1])
    text = "one two " * (alignment.BLOCK_BYTES // 8 + 1)
    docs = spark.range(alignment.BLOCKS_PER_FILE + 2).coalesce(1).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    assert alignment.align_texts(docs, A_FILE, B_FILE).count() == alignment.BLOCKS_PER_FILE + 2
    sizes = [row["count"] for row in tables[0].groupBy(F.input_file_name()).count().collect()]
    assert sorted(sizes) == [2, alignment.BLOCKS_PER_FILE]
