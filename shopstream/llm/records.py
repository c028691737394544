"""Tokenised documents in length-delimited binary files.

A file is a row of records. Each record is framed as::

    length of the data   8 bytes, little-endian
    masked CRC-32 of the length bytes   4 bytes
    data
    masked CRC-32 of the data   4 bytes

The data is the document's id (8 bytes, signed) and its token ids, each as 2 or 4 bytes as the vocabulary needs.
Beside ``part-00000.rec`` lies ``part-00000.idx`` with the place of each record as 8 bytes, so that a
training job can read the records in any order.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import zip_longest
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import file_system, new_file, stored
from shopstream.llm.text import flat_bytes, slices, text_blocks

#: A document without an id is stored under this one.
NO_ID = -(1 << 63)
#: A worker remembers the tokens of up to twice as many words, in about 200 MB.
KNOWN_WORDS = 500_000
#: A word, one to a line, of Latin letters between punctuation: the word, what stands before, the letters, what follows. An apostrophe
#: before letters may belong to them, and ``<`` may begin a special token, so neither is parted from what follows. ``İ`` is left out, as its lower case is a letter and an accent.
_LATIN = rb"(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|\xc4[\x80-\xaf\xb1-\xbf]|[\xc5-\xc8][\x80-\xbf])++"
PARTS = re.compile(rb"^(([!-&(-/:;=>?@\[-`{-~]*)(" + _LATIN + rb")([!-/:;=>?@\[-`{-~]*))$", re.MULTILINE)


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data that holds checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    length = len(data).to_bytes(8, "little")
    return b"".join((length, masked_crc(length).to_bytes(4, "little"), data, masked_crc(data).to_bytes(4, "little")))


def read_record(stream) -> bytes | None:
    """The data of the record at the stream's position; None at the end. Raises ValueError if it is damaged."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_crc(head[:8]) != int.from_bytes(head[8:], "little"):
        raise ValueError("damaged record length")
    length = int.from_bytes(head[:8], "little")
    data, check = stream.read(length), stream.read(4)
    if len(data) < length or len(check) < 4 or masked_crc(data) != int.from_bytes(check, "little"):
        raise ValueError("damaged record data")
    return data


def record_at(uri: str, number: int) -> bytes:
    """The data of one record of a ``.rec`` file, found through its index."""
    system, path = file_system(uri)
    with system.open_input_file(path.removesuffix(".rec") + ".idx") as index:
        index.seek(8 * number)
        place = int.from_bytes(index.read(8), "little")
    with system.open_input_file(path) as file:
        file.seek(place)
        return read_record(file)


class WordEncoder:
    """Encodes texts as token ids, word by word, and remembers the words it has seen.

    The vocabulary must split at white space and drop it, so that a word's tokens do not depend on its neighbours.
    If it also ignores case and parts letters from punctuation, ``(Word).`` is put together from ``(``, ``word`` and ``).``,
    which are far fewer than the words as written.
    """

    def __init__(self, vocabulary: str, width: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.kind = np.dtype(f"<u{width}")
        self.seen: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        marks = [(c, self._ids(c)) for c in "~^|=+"]
        self.mark, self.mark_id = next(((c, ids[0]) for c, ids in marks if len(ids) == 1), (None, None))
        self.word_ends = self._word_ends(json.loads(vocabulary)["model"].get("end_of_word_suffix"))

    def _word_ends(self, suffix: str | None) -> np.ndarray | None:
        """Which ids end a run of letters; None if words cannot be put together from their parts."""
        normal, parted, added = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder()
        if not suffix or not normal or not parted or normal.normalize_str(ascii_uppercase) != ascii_lowercase:
            return None
        if [x for x, _ in parted.pre_tokenize_str("(ab.,")] != ["(", "ab", ".,"] or any(x.content[:1] != "<" for x in added.values()):
            return None
        ends = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        return ends

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _remember(self, words: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        data, width = ids.astype(self.kind).tobytes(), self.kind.itemsize
        self.seen.update(zip(words, [data[i:j] for i, j in zip((starts * width).tolist(), (ends * width).tolist())], strict=True))

    def _encode_words(self, words: list[bytes]) -> None:
        """Encode many words in one call, with a mark of one token between them; words that hold the mark go alone."""
        alone = [w for w in words if self.mark is None or self.mark.encode() in w]
        self.seen.update((w, np.array(self._ids(w.decode()), self.kind).tobytes()) for w in alone)
        words = [w for w in words if w not in self.seen]
        if words:
            ids = np.array(self._ids(f" {self.mark} ".join([*(w.decode() for w in words), ""])))
            ends = np.flatnonzero(ids == self.mark_id)
            self._remember(words, ids, np.concatenate([[0], ends[:-1] + 1]), ends)

    def _encode_letters(self, words: list[bytes]) -> None:
        """Encode many runs of letters in one call; the ids themselves tell where each ends."""
        ids = np.array(self._ids(b" ".join(words).decode()))
        ends = np.flatnonzero(self.word_ends[ids]) + 1
        self._remember(words, ids, np.concatenate([[0], ends[:-1]]), ends)

    def _learn(self, words: list[bytes]) -> None:
        """Add words to those seen."""
        parts, whole = [], set(words)
        if self.word_ends is not None:
            # Without a letter from another alphabet, lower case is the same before and after accents are joined.
            parts = [(w, head, core.lower() if core.isascii() else core, tail) for w, head, core, tail in PARTS.findall(b"\n".join(words))]
        if parts:
            parted, heads, letters, tails = zip(*parts)
            whole = whole.difference(parted).union(heads, tails) - {b""}
            self._encode_new(self._encode_letters, set(letters))
        self._encode_new(self._encode_words, whole)
        seen = self.seen
        seen[b""] = b""
        seen.update([(word, seen[head] + seen[core] + seen[tail]) for word, head, core, tail in parts])

    def _encode_new(self, encode: Callable[[list[bytes]], None], words: set[bytes]) -> None:
        if words := list(words.difference(self.seen)):
            encode(words)

    def _meet(self, words: list[bytes]) -> None:
        """Make sure that all these words are among those seen."""
        new = set(words).difference(self.seen)
        if len(self.seen) > KNOWN_WORDS:
            # Common words return from the older half, rare ones are forgotten with it.
            self.older, self.seen, new = self.seen, {}, set(words)
        known = self.older.keys() & new
        self.seen.update((w, self.older[w]) for w in known)
        new = list(new - known)
        for first in range(0, len(new), 5000):
            self._learn(new[first : first + 5000])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The token ids of each text, one after the other in ``width`` bytes each."""
        out = [[] for _ in texts]
        for block in zip_longest(*map(text_blocks, texts), fillvalue=b""):
            # Arrow finds the different words and puts the tokens of all words together; Python only sees each different word.
            words = pc.ascii_split_whitespace(pa.array(block, pa.large_binary()).view(pa.large_string()))
            bounds, numbered = words.offsets.to_numpy(), words.flatten().dictionary_encode()
            listed = pa.ListArray.from_arrays([0, len(numbered.dictionary)], numbered.dictionary.view(pa.large_binary()))
            different = pc.binary_join(listed, pa.scalar(b" ", pa.large_binary()))[0].as_py().split(b" ")
            self._meet(different)
            found = [self.seen[w] for w in different]
            ends = np.cumsum([0, *map(len, found)])
            tokens = pa.Array.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(found))])
            data, places = flat_bytes(tokens.take(numbered.indices))
            data, places = memoryview(data), places[bounds].tolist()
            for ids, start, end in zip(out, places, places[1:]):
                ids.append(data[start:end])
        return [b"".join(x) for x in out]


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str, width: int) -> WordEncoder:
    """The worker process's encoder, kept from task to task."""
    return WordEncoder(vocabulary, width)


def write_tokens(docs: DataFrame, vocabulary_file: str, folder: str, end_id: int) -> DataFrame:
    """Tokenise every text and write the records in ascending ``doc_id`` order over numbered files.

    ``vocabulary_file`` is a JSON vocabulary of the tokenizers library that drops white space; ``end_id``
    closes each document. ``docs`` needs ``doc_id, text``; other columns are ignored. A null text is empty. Rows without
    an id come first; rows that share one follow each other. Returns one row per file:
    ``part, file, records, tokens``; a table without rows writes no file.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_str(vocabulary.value).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    end = end_id.to_bytes(width, "little")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary.value, width)
        part, places, tokens, place = TaskContext.get().partitionId(), [], 0, 0
        batches = (x for batch in batches for x in slices(batch, 1, 8 << 20))
        batch = next(batches, None)
        if batch is None:
            return
        uri = f"{folder}/part-{part:05d}"
        with new_file(f"{uri}.rec") as file:
            while batch is not None:
                for doc_id, text in zip(batch.column(0), encoder.encode(batch.column(1).to_pylist())):
                    ids = text + end
                    record = framed(doc_id.as_py().to_bytes(8, "little", signed=True) + ids)
                    places.append(place)
                    place += file.write(record) or len(record)
                    tokens += len(ids) // width
                batch = next(batches, None)
        with new_file(f"{uri}.idx") as file:
            file.write(np.array(places, "<u8").tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (part, f"{uri}.rec", len(places), tokens, width)], ["part", "file", "records", "tokens", "width"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ordered.mapInArrow(written, "part bigint, file string, records bigint, tokens bigint, width bigint"), "token-files")


def read_tokens(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Read token files back and check every record.

    ``files`` is what ``write_tokens`` returned. Gives one row per record: ``doc_id``, ``start`` (tokens of all records before it), ``n_tokens``
    and ``ids_crc32`` (CRC-32 of the ids as little-endian 32-bit integers). A damaged record raises an error.
    """

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["file"])
                start, rows = row["start"], []
                with system.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
                    while (data := read_record(stream)) is not None:
                        ids = np.frombuffer(data, f"<u{row['width']}", offset=8).astype("<u4")
                        doc_id = int.from_bytes(data[:8], "little", signed=True)
                        rows.append((None if doc_id == NO_ID else doc_id, start, len(ids), zlib.crc32(ids)))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file: the running total of their tokens is small work for one task.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("start", F.coalesce(before, F.lit(0)))
    tasks = max(1, files.count())
    return placed.repartitionByRange(tasks, "part").mapInArrow(checked, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
