"""Corpus operators against plain versions, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shopstream.llm import decontaminate, language, line_dedup, mixing, neighbours, quality, records, simhash, urls, warc

DOCS = "doc_id bigint, text string, lang string, source string, component_id string, component string"
ODD = [None, "", " \n\t", "one", "1 2 3", "a b c d", "Ünï çødé ☃ 日本語", "x " * 30_000]


def rows(texts, lang="en", source="s"):
    """Documents with extra columns whose names clash with those the operators make."""
    return [(i, t, lang, source, "mine", "mine") for i, t in enumerate(texts)]


def prose(draw, words, letters="abcdefgh"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    base = [prose(draw, 120) for _ in range(12)]
    near = [" ".join(w if draw.random() > 0.01 else "new" for w in t.split()) for t in base for _ in range(4)]
    return base + near + base[:3] + ODD


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    parts = [b" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, texts):
    prints = [plain_fingerprint(t) for t in texts]
    groups = list(range(len(texts)))
    for _ in texts:
        groups = [min(g for p, g in zip(prints, groups) if (p ^ own).bit_count() <= 4) for own in prints]
    got = simhash.near_duplicates(spark.createDataFrame(rows(texts), DOCS)).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in got} == dict(enumerate(zip(prints, groups)))
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows(texts), DOCS))
    assert {r["doc_id"] for r in kept.collect()} == set(groups) and kept.columns[-1] == "component"


def test_close_values_in_many_groups(monkeypatch, spark):
    """A crowd of fingerprints around one value, dealt over many groups and codes."""
    monkeypatch.setattr(simhash, "GROUP_ROWS", 16)
    draw = random.Random(2)
    centre = draw.getrandbits(63)
    values = sorted({centre ^ sum(1 << b for b in draw.sample(range(63), draw.randint(0, 5))) for _ in range(150)} | {draw.getrandbits(63) for _ in range(100)})
    links = simhash.similar_fingerprints(spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint bigint, node bigint"))
    groups = list(range(len(values)))
    for _ in range(12):
        groups = [min(g for p, g in zip(values, groups) if (p ^ own).bit_count() <= 4) for own in values]
    found = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(values))] == groups


def test_links_between_groups_without_fingerprints_of_their_own(monkeypatch, spark):
    """Two fingerprints that differ in four leading bits only meet on values whose leading bits neither has."""
    monkeypatch.setattr(simhash, "GROUP_ROWS", 1)
    draw = random.Random(10)
    values = [0, 0b1111 << 59] + [(31 << 58) + draw.getrandbits(50) for _ in range(60)]
    links = simhash.similar_fingerprints(spark.createDataFrame([(v, i) for i, v in enumerate(values)], "fingerprint bigint, node bigint"))
    assert (1, 0) in {tuple(r) for r in links.collect()}


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(200), 200)
    links = [(max(a, b), min(a, b)) for a, b in zip(order[:150], order[1:150])]
    got = simhash.connected_components(spark.createDataFrame(links, "node bigint, low bigint")).collect()
    assert {r["node"]: r["component"] for r in got} == {x: min(order[:150]) for x in order[:150] if x != min(order[:150])}


def test_nearest_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(900, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]
    table = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    table += [(900, None, 1), (920, [0.0] * 16, 1), (940, [float("nan")] * 16, 1), (960, [None] * 16, 1), (980, [1.0] * 3, 1)]
    got = neighbours.nearest(spark.createDataFrame(table, "vec_id bigint, embedding array<float>, rank int"), "vec_id % 20 = 0", k=5)
    found = {}
    for r in sorted(got.collect(), key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 900, 20):
        score = [sum(a * b for a, b in zip(exact[q], x)) for x in exact]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-score[i], i))[:5]
        hits += len(set(best) & set(found[q]))
    assert len(found) == 45 and hits >= 0.9 * 45 * 5
    assert found[120] == [100, 101, 102, 103, 104] or found[120][0] not in range(100, 400)


def test_queries_of_a_crowded_range_are_dealt_in_blocks(monkeypatch, spark, tmp_path):
    """No task compares far more than ``GROUP_ROWS`` vectors or queries, and together they still meet all pairs."""
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 64)
    compare, sizes = neighbours.best_pairs, str(tmp_path)

    def noted(queries, query_ids, others, other_ids, k):
        with open(os.path.join(sizes, f"{os.getpid()}"), "a") as file:
            file.write(f"{len(queries)} {len(others)}\n")
        return compare(queries, query_ids, others, other_ids, k)

    monkeypatch.setattr(neighbours, "best_pairs", noted)
    draw = np.random.default_rng(13)
    vectors = draw.normal(size=(700, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    got = neighbours.nearest(table, "vec_id % 2 = 0", k=3, most_ranges=1).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    best = np.argsort(-exact, axis=1)[:, :3]
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in got} == {(q, n + 1): best[q, n] for q in range(0, 700, 2) for n in range(3)}
    noted_sizes = np.array([line.split() for file in tmp_path.iterdir() for line in file.read_text().splitlines()], int)
    assert len(noted_sizes) and noted_sizes.max() <= 2 * 64


@pytest.mark.parametrize(("clusters", "most_work"), [(None, 1.0), (300, 0.1)])
def test_curves_find_the_nearest_with_fewer_comparisons_than_all_pairs(clusters, most_work):
    """Curves are chosen on a sample and judged on all vectors."""
    draw = np.random.default_rng(17)
    vectors = draw.normal(size=(30_000, 48))
    if clusters:
        vectors = 0.1 * vectors + draw.normal(size=(clusters, 48))[draw.integers(0, clusters, len(vectors))]
    longest = np.linalg.norm(vectors, axis=1).max()
    fitted = neighbours.choose_curves(vectors[::2], longest, k=20, recall=0.92, most_curves=24, most_ranges=750, seed=3)
    asked = np.arange(0, len(vectors), 40)
    product = vectors[asked] @ vectors.T
    product[np.arange(len(asked)), asked] = -np.inf
    best = np.argsort(-product, axis=1)[:, :20]
    found, compared = np.zeros(best.shape, bool), 0
    for curve in range(len(fitted.ranges)):
        part, own = fitted.range_of(curve, vectors, False), fitted.range_of(curve, vectors[asked], True)
        found |= np.abs(part[best] - own[:, None]) <= 1
        compared += (np.abs(part - own[:, None]) <= 1).sum()
    assert found.mean() >= 0.9
    assert compared < most_work * product.size


def test_no_key_range_is_empty_beside_a_crowded_key():
    vectors = np.random.default_rng(16).normal(size=(3000, 8))
    vectors[:1000] = vectors[0]
    fitted = neighbours.fit_curves(vectors, np.linalg.norm(vectors, axis=1).max(), curves=4, ranges=16, seed=3)
    for curve in range(4):
        assert np.bincount(fitted.range_of(curve, vectors, False), minlength=len(fitted.ranges[curve]) + 1).all()


def test_hilbert_curve_moves_one_step_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_mix_meets_targets(spark):
    draw = random.Random(5)
    docs = [(i, "w " * draw.randint(0, 60), "en", draw.choice(["a", "b", "c", None]), "x", "x") for i in range(600)] + [(600, None, "en", "d", "x", "x")]
    table = spark.createDataFrame(docs, DOCS)
    got = mixing.mix(table).collect()
    again = mixing.mix(table.orderBy(F.desc("doc_id")).repartition(5)).collect()
    assert sorted(got) == sorted(again) and len(got) == len(docs)
    source = {d[0]: d[3] for d in docs}
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        assert r["size"] == len((docs[r["doc_id"]][1] or "").split()) and r["taken"] <= 2 * r["size"]
        size[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= 60 for s in target)
    copies = {r["doc_id"]: r["copies"] for r in got}
    assert Counter(r["doc_id"] for r in mixing.mixed(table).collect()) == +Counter(copies)


def test_balancing_keeps_chances():
    sizes, chance = np.arange(40, 0, -1), np.full(40, 0.3)
    drawn = np.mean([mixing.balance(chance, sizes, random.Random(i), True) for i in range(2000)], axis=0)
    assert np.abs(drawn - 0.3).max() < 0.06


def test_repeated_lines_match_a_plain_search(spark):
    draw = random.Random(6)
    passage = [prose(draw, 20) for _ in range(6)]
    docs = ["\n".join([prose(draw, 4), *passage, prose(draw, 4)]), "\n".join([*passage[1:5], "own"]), "\n".join(passage[:2]), "\n".join(["la"] * 9), "\n\n\n\n\n", *ODD]
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows(docs), DOCS)).collect()}
    expected = dict(enumerate(docs)) | {1: "own", 3: "la\nla\nla"}
    assert {i: r["text"] for i, r in got.items()} == expected
    assert got[1]["lines_removed"] == 4 and got[0]["lines_removed"] == 0


def test_where_texts_are_cut_and_how_words_are_counted(spark):
    cut = {
        "": [""], "One. Two": ["One. ", "Two"], "a.b c , d": ["a.b c , d"], 'Go?" \t (x) y.': ['Go?" \t ', "(x) y."], "a.     b": ["a.     b"], "a.) ) b": ["a.) ", ") b"],
        "a.\n\n b\n": ["a.\n", "\n", " b\n", ""], "\u3042\u3002\u3044\uff01\n": ["\u3042\u3002", "\u3044\uff01\n", ""], "\u2026\u00bb c": ["\u2026\u00bb ", "c"],
    }
    docs = spark.createDataFrame([(x,) for x in cut], "text string")
    assert {r["text"]: r["p"] for r in docs.select("text", line_dedup._pieces().alias("p")).collect()} == cut
    words = {"one": 1, "one two": 2, "one  two": 2, "a\tb c": 3, "\u00e9t\u00e9 \u3042 b": 3, "a\x0bb\fc\rd": 4}
    docs = spark.createDataFrame([(x,) for x in words], "text string")
    assert {r["text"]: r["n"] for r in docs.select("text", line_dedup._words(F.col("text")).alias("n")).collect()} == words


def test_a_heading_between_blank_lines_is_no_passage(spark):
    draw = random.Random(14)
    own = [[prose(draw, 9) for _ in range(4)] for _ in range(2)]
    docs = [f"{a}\n\nHeading\n\n{b}\n\n{c}\n{d}" for a, b, c, d in own]
    docs.append("\n\n".join(["start", *own[0][1:], "end"]))
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows(docs), DOCS)).collect()}
    assert got == {0: docs[0], 1: docs[1], 2: "start\n\n\nend"}


def test_passages_repeat_inside_long_lines(spark):
    draw = random.Random(15)
    a, b, c, d, e = (prose(draw, 15) + "." for _ in range(5))
    long = prose(draw, 60)
    docs = [f"{a} {b}  {c} {d}\n{e}", f"Own start. {a} {b}  {c} {d} Own end.\nlast", f"{a} {b}  {c} {d}\n{e}", f"{b}  {c} {d}\n{e}\nX. Y.", long, long, f"One. {long}\nTwo.", f"{a} {b}"]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows(docs), DOCS)).collect()}
    assert got == {0: docs[0], 1: "Own start. Own end.\nlast", 2: "", 3: "X. Y.", 4: long, 5: "", 6: "One.\nTwo.", 7: docs[7]}


def test_token_files_hold_every_token(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = [*ODD, "It's 5~6 ~ tilde~ I'LL <|endoftext|> e\u0301 \u0301x \x1c a\u00a0b"]
    table = spark.createDataFrame(rows(docs)[::-1], DOCS).repartition(3)
    written = records.write_tokens(table, file, str(tmp_path), end_id=2)
    tokenizer, start = Tokenizer.from_file(file), 0
    for row, text in zip(sorted(records.read_tokens(spark, written).collect()), docs, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    first = written.orderBy("part").first()
    assert int.from_bytes(records.record_at(first["file"], first["records"] - 1)[:8], "little") == first["records"] - 1
    data = bytearray(open(first["file"], "rb").read())
    data[20] ^= 1
    (tmp_path / "damaged").write_bytes(data)
    with open(tmp_path / "damaged", "rb") as stream, pytest.raises(ValueError, match="damaged"):
        records.read_record(stream)


def test_words_put_together_from_parts_have_the_tokens_of_the_whole_text():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(21)
    pieces = ["'", "''", "s", "S", "LL", "re", "don", "Été", "H\u0331", "e\u0301", "\u0338", "=", "(", ").", "<|endoftext|>", "<|ENDOFTEXT|>", "<", "~", "7", "İ", "ß", "Ω", "日本", "\u00a0", "&&&", "_"]
    texts = [" ".join("".join(draw.choices(pieces, k=draw.randint(1, 5))) for _ in range(40)) for _ in range(300)]
    tokenizer, encoder = Tokenizer.from_file(file), records.WordEncoder(open(file, encoding="utf-8").read(), 2)
    assert encoder.word_ends is not None
    got = encoder.encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u2").tolist() for ids in got] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_only_ascii_white_space_parts_words():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(file), records.WordEncoder(open(file, encoding="utf-8").read(), 2)
    texts = ["", " \t\x0b\f\r\n", "a\x0bb\fc  d\re\n", "a\u00a0b \u3000c\u2028d", "same same  Same", "", "last"] + ["wide " * 1_000_000]
    got = [np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode([text.encode() for text in texts])]
    assert got[:-1] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts[:-1]]
    assert got[-1] == tokenizer.encode("wide", add_special_tokens=False).ids * 1_000_000


def test_languages_of_held_out_texts(spark):
    draw = random.Random(7)
    alphabets = {"xx": "abcdeo", "yy": "fghijou", "zz": "klmnpqa"}
    docs = [(i, prose(draw, 40, alphabets[lang]), lang, "s", "x", "x") for i in range(300) for lang in [draw.choice(list(alphabets))]]
    model = language.train(spark.createDataFrame(docs[:200], DOCS))
    mixed = prose(draw, 60, alphabets["xx"]) + " " + prose(draw, 40, alphabets["yy"])
    odd = [(1000 + i, t, None, None, "x", "x") for i, t in enumerate([mixed, None, "", "12 345", "☃ !"])]
    got = {r["doc_id"]: r for r in language.predict(spark.createDataFrame(docs[200:] + odd, DOCS), model).collect()}
    assert np.mean([got[d[0]]["lang_pred"] == d[2] for d in docs[200:]]) > 0.97
    assert sorted(got[1000]["languages"]) == ["xx", "yy"] and 0.5 < got[1000]["score"] < 0.7
    assert all((got[i]["lang_pred"], got[i]["score"]) == ("und", 0) for i in range(1001, 1005))
    nothing = language.train(spark.createDataFrame([], DOCS))
    assert {r["lang_pred"] for r in language.predict(spark.createDataFrame(docs[:3], DOCS), nothing).collect()} == {"und"}


def test_benchmark_items_match_a_plain_search(spark):
    draw = random.Random(8)
    items = [prose(draw, n) for n in (12, 15, 40, 60)] + ["too short", None, ""]
    changed = items[3].split()
    changed[0] = changed[59] = "other"
    docs = [prose(draw, 50) + " " + items[0].upper().replace(" ", ", ") + " " + prose(draw, 9), items[2], " ".join(changed), " ".join(items[1].split()[:9]), items[1] + "\n" + items[0], *ODD]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = decontaminate.find_benchmark_items(spark.createDataFrame(rows(docs), DOCS), bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 0), (1, 2), (2, 3), (4, 0), (4, 1)]
    assert next(r for r in got if r["doc_id"] == 0)["first_word"] == 50
    assert next(r for r in got if r["doc_id"] == 2)["similarity"] == pytest.approx(54 / 58)


def test_documents_shorter_than_a_benchmark_item(spark):
    draw = random.Random(11)
    item = prose(draw, 60).split()
    docs = [" ".join(item[:-1]), " ".join(item[3:]), " ".join(item[:40]), " ".join(item[:30] + ["other"] + item[31:59])]
    bench = spark.createDataFrame([(0, " ".join(item)), (1, prose(draw, 30))], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontaminate.find_benchmark_items(spark.createDataFrame(rows(docs), DOCS), bench).collect()}
    assert got == {(0, 0): pytest.approx(55 / 56), (1, 0): pytest.approx(53 / 56), (3, 0): pytest.approx(50 / 61)}


def test_quality_follows_text_and_site(spark):
    draw = random.Random(9)
    docs, labels = [], []
    for i in range(900):
        good = draw.random() < 0.7
        docs.append((i, prose(draw, 40) + ("" if good else " awful"), "news" if good or i % 3 else "spam", None if i % 50 == 0 else "p"))
        labels.append((i, good))
    docs += [(900, None, "news", "p"), (901, "", None, None)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, host string, path string")
    got = {r["doc_id"]: r for r in quality.judge_quality(table, spark.createDataFrame(labels[:600], "doc_id bigint, good boolean")).collect()}
    assert len(got) == len(docs) and np.mean([got[i]["keep"] == good for i, good in labels[600:]]) > 0.95
    assert min(r["site"] for r in got.values() if r["host"] == "news") > max(r["site"] for r in got.values() if r["host"] == "spam")
    assert len(quality.judge_quality(table, spark.createDataFrame([], "doc_id bigint, good boolean")).collect()) == len(docs)


def test_archives_come_back_whole(spark, tmp_path):
    same = "<p>" + "s" * 200
    pages = [(5, "http://a/\r\nX: y", same), (3, None, same), (4, "http://b", "short"), (2, "u", "short"), (1, "u", None), (9, "u", "é\r\n\r\nWARC/1.1\r\n" * 9000)]
    crawled = warc.write_crawl(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{tmp_path}/crawled")
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_archives(warc.normalise_archives(crawled, f"{tmp_path}/seekable")).collect()}
    payload = {i: (html or "").encode() for i, _, html in pages}
    kind = lambda i: ("revisit", 3) if i == 5 else ("response", None)
    assert got == {i: (len(p), hashlib.sha256(p).hexdigest(), *kind(i)) for i, p in payload.items()}


def test_url_rules_and_model(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/x/")]
    pages = [(i, f"https://good{i}.com/news/{i}") for i in range(100)] + [(100 + i, f"https://w.BAD.com/x/casino-{i}?q#f") for i in range(100)]
    pages += [(200, "https://other.org/x/casino-7"), (201, "https://good5.org/news/5"), (202, None), (203, "no scheme"), (204, "http://notbad.com"), (205, "a://xbad.com/x/")]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), rules).collect()}
    assert (got[101]["host"], got[101]["path"], got[101]["rule"], got[101]["verdict"]) == ("w.bad.com", "/x/casino-1", "bad.com/x/", "block")
    assert (got[200]["verdict"], got[201]["verdict"], got[200]["rule"]) == ("block", "allow", None)
    assert (got[202]["host"], got[203]["path"], got[204]["rule"], got[205]["rule"]) == ("", "", None, "com/")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    bench = spark.createDataFrame([], "item_id bigint, text string")
    for result in (
        simhash.near_duplicates(docs), mixing.mix(docs), mixing.mixed(docs), line_dedup.without_repeated_lines(docs), decontaminate.find_benchmark_items(docs, bench),
        neighbours.nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), "true"),
        quality.judge_quality(spark.createDataFrame([], "doc_id bigint, text string, host string, path string"), spark.createDataFrame([], "doc_id bigint, good boolean")),
        urls.judge_urls(spark.createDataFrame([], "page_id bigint, url string"), [("allow", "com", "/")]),
    ):
        assert result.collect() == []


def test_empty_tables_write_no_files(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert records.read_tokens(spark, records.write_tokens(spark.createDataFrame([], DOCS), file, str(tmp_path), 2)).collect() == []
    crawled = warc.write_crawl(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path))
    assert warc.read_archives(warc.normalise_archives(crawled, str(tmp_path))).collect() == []


def test_documents_in_several_known_languages_stay(spark):
    import corpus_pipeline

    draw = random.Random(12)
    alphabets = {"xx": "abcdeo", "yy": "fghijou", "zz": "klmnpqa"}
    docs = [(i, prose(draw, 40, alphabets[lang]), lang, "s", "x", "x") for i in range(150) for lang in [draw.choice(list(alphabets))]]
    mixed = " ".join(prose(draw, n, letters) for n, letters in zip((40, 30, 30), alphabets.values()))
    docs += [(150, mixed, None, "s", "x", "x"), (151, "12 345", None, "s", "x", "x"), (152, None, None, "s", "x", "x")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(docs, DOCS), "")
    assert {r["doc_id"] for r in kept.collect()} == set(range(151))


def test_pipeline(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    docs = columns = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns.columns
    assert 0 < corpus_pipeline.run(spark, folder).count()


def test_short_benchmark_items_match_word_for_word(spark):
    items = [(1, "Who wrote it?"), (2, "Paris"), (3, "one two three four"), (4, "?"), (5, "who WROTE it")]
    texts = ["They ask: who wrote it, and who wrote it first.", "who it wrote", "in paris; one two three, four", "one two three", None, ""]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, _found string")
    found = {tuple(r) for r in decontaminate.find_benchmark_items(docs, benchmark).collect()}
    assert found == {(0, 1, 1.0, 2), (0, 5, 1.0, 2), (2, 2, 1.0, 1), (2, 3, 1.0, 2)}
    kept = decontaminate.without_benchmark_items(docs, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {1, 3, 4, 5} and kept.columns == docs.columns


def test_a_lone_document_says_nothing_about_its_own_site(spark):
    """Made-up sites: the only document of a site gets the share that all documents have."""
    good, bad = "clear helpful words here", "spam cheap pills now"
    rows = [(i, good if i % 2 else bad, "big", None) for i in range(60)] + [(100, good, "lone", "a"), (101, bad, "other", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, host string, path string")
    labels = spark.createDataFrame([(i, bool(i % 2)) for i in range(60)], "doc_id bigint, good boolean")
    site = {r["doc_id"]: r["site"] for r in quality.judge_quality(docs, labels).collect()}
    assert site[100] == pytest.approx(site[101]) and len(site) == 62
