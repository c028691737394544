"""Remove passages that repeat across documents, sentence by sentence.

Texts are cut at line ends and sentence ends. Every three consecutive pieces
form a window, or fewer if they hold 50 words; blank pieces between them do not
count. A window that occurs more than once in the whole table stays at its first
place; the pieces that its later occurrences cover are merged and removed, so a
longer passage goes as a whole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

#: After a line break, after the spaces behind a sentence, and after full-width marks, which no space follows. Most places stand behind
#: a letter, and most spaces behind a word: the two quick tests that pass these over halve the time.
_CUTS = (
    r"""(?<![!-~])(?:(?<=\n)|(?<=[.!?…"'”’») \t][ \t])(?=\S)(?<=[.!?…]["'”’»)]?[ \t]{1,4})"""
    r"""|(?<=[。！？])(?=[^\n]))"""
)


def _pieces() -> F.Column:
    """The sentences of ``text``, each with the spaces or the line break behind it; together they are the text."""
    return F.split("text", _CUTS)


def _words(text: F.Column) -> F.Column:
    """Words between white space. Where only single spaces part them, counting those is much faster than splitting."""
    spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))
    other = reduce(or_, [text.contains(x) for x in ("  ", "\t", "\n", "\x0b", "\f", "\r")])
    return F.when(other, F.size(F.split(text, r"\s+"))).otherwise(spaces + 1)


def _hashed_pieces(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``pieces``: the number, from 1, the hash and the words of each filled piece."""
    # A piece holds no line break but the one at its end.
    bare = F.transform(_pieces(), lambda x: F.trim(F.replace(x, F.lit("\n"), F.lit(""))))
    numbered = F.transform(bare, lambda x, i: F.struct((i + 1).alias("piece"), F.xxhash64(x).alias("hash"), _words(x).alias("words")))
    return docs.select("doc_id", F.filter(numbered, lambda x: x["hash"] != F.xxhash64(F.lit(""))).alias("pieces"))


def _windows(filled: DataFrame, pieces: int, words: int) -> DataFrame:
    """``doc_id``, the numbers of the window's first and last piece, and ``key``, a hash of its filled pieces in 96 bits."""

    def window(first: F.Column, i: F.Column) -> F.Column:
        last, hashes, length = first["piece"], [first["hash"]], first["words"]
        for n in range(1, pieces):
            more = F.get("pieces", i + n)
            last = F.when(length >= words, last).otherwise(more["piece"])
            hashes.append(F.when(length < words, more["hash"]))
            length = length + F.coalesce(more["words"], F.lit(0))
        return F.struct(first["piece"].alias("piece"), last.alias("last"), F.struct(F.xxhash64(*hashes).alias("a"), F.hash(*hashes).alias("b")).alias("key"))

    return filled.select("doc_id", F.explode(F.transform("pieces", window)).alias("w")).select("doc_id", "w.*").where("last is not null")


def repeated_pieces(docs: DataFrame, pieces: int = 3, words: int = 50) -> DataFrame:
    """Pieces that later occurrences of repeated windows cover: ``doc_id`` and ``covered``, their numbers from 1."""
    # Texts are cut and hashed once, which takes longer than all the rest.
    windows = _windows(stored(_hashed_pieces(docs), "pieces"), pieces, words)
    place = F.struct("doc_id", "piece", "last")
    first = windows.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first")
    # Read from a table, a window that occurs very often can be split over several tasks of the join.
    first = stored(first, "first-windows")
    later = windows.join(first, "key").where(place != F.col("first"))
    covered = later.select("doc_id", "first", F.explode(F.sequence("piece", "last")).alias("piece"))
    # An occurrence may overlap the first one, as in a line repeated many times; the first one stays whole.
    covered = covered.where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("piece") > F.col("first.last")))
    return covered.groupBy("doc_id").agg(F.collect_set("piece").alias("covered"))


def _shown(i: F.Column, at: F.Column) -> F.Column:
    """Piece ``i`` with what parts it from the next kept one: what stood on different lines stays on different lines."""
    part, following = F.get("_parts", i - 1), F.get("_kept", at + 1)
    line_end = F.lit("\n")
    bare = F.when(part.endswith(line_end), part.substr(F.lit(1), F.length(part) - 1)).otherwise(F.rtrim(part))
    line_between = F.exists(F.slice("_parts", i, following - i), lambda x: x.endswith(line_end))
    return (
        F.when((following == i + 1) | (i == F.size("_parts")), part)
        .when(following.isNull(), bare)
        .when(line_between, F.concat(bare, line_end))
        .otherwise(part)
    )


def without_repeated_lines(docs: DataFrame, pieces: int = 3, words: int = 50) -> DataFrame:
    """Remove repeated passages of at least ``pieces`` lines or sentences, or of fewer that hold ``words`` words.

    First means the smallest ``doc_id``, then the first place. ``docs`` needs ``doc_id, text``. All rows come back with all their
    columns, ``text`` without the removed pieces (empty if all are removed), and with ``lines_removed``, which counts each sentence
    of a line. Pieces are compared without the spaces around them. Blank lines do not count, but go with a passage that they
    are part of. Null texts and shorter texts stay as they are, as do rows without a ``doc_id``. Rows that share a
    ``doc_id`` count as one document.
    """
    covered = repeated_pieces(docs.where("doc_id is not null").select("doc_id", "text"), pieces, words).withColumnsRenamed({"doc_id": "_repeats", "covered": "_covered"})
    joined = docs.drop("lines_removed").join(covered, docs["doc_id"] == F.col("_repeats"), "left")
    cut = joined.withColumn("_parts", F.when(F.col("_covered").isNotNull(), _pieces()))
    cut = cut.withColumn("_kept", F.array_except(F.sequence(F.lit(1), F.size("_parts")), "_covered"))
    return (
        cut.withColumn("lines_removed", F.when(F.col("_covered").isNull(), 0).otherwise(F.size("_covered")))
        .withColumn("text", F.when(F.col("_covered").isNull(), F.col("text")).otherwise(F.array_join(F.transform("_kept", _shown), "")))
        .drop("_repeats", "_covered", "_parts", "_kept")
    )
