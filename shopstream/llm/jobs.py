"""The corpus jobs: each takes the session and the folder with the tables, and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import alignment, decontaminate, language, line_dedup, mixing, neighbours, quality, range_join, records, simhash, urls, warc
from shopstream.session import run_folder


#: Site rules for crawled URLs: verdict, host, path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by steps of at most four bits."""
    return simhash.near_duplicates(table(spark, tables, "documents"), shingle_words=4, max_distance=4)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words to take from every document so that the sources come near their targets."""
    return mixing.mix(table(spark, tables, "documents"), weights=(5, 2, 1), share=1.5, most=2)


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Token files of all documents, written to a new folder and read back."""
    return tokenised(table(spark, tables, "documents"))


def tokenised(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return records.read_tokens(spark, records.write_tokens(docs, vocabulary, run_folder(spark, "tokens"), end_id=2))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of those with a known one."""
    docs = table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_benchmark_items(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return neighbours.nearest(table(spark, tables, "embeddings"), queries="vec_id % 20 = 0", k=20)


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return line_dedup.without_repeated_lines(table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is of good quality and not toxic, with its source as host and its language as path."""
    docs = table(spark, tables, "documents").withColumnsRenamed({"source": "host", "lang": "path"})
    labels = table(spark, tables, "labels").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))
    return quality.judge_quality(docs, labels)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written as web archives, made seekable, and read back."""
    folder = run_folder(spark, "archives")
    crawled = warc.write_crawl(table(spark, tables, "pages"), f"{folder}/crawled")
    return warc.read_archives(warc.normalise_archives(crawled, f"{folder}/seekable"))


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's URL."""
    return urls.judge_urls(table(spark, tables, "pages"), URL_RULES)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of vectors with a cosine of at least 0.95."""
    return range_join.near_vectors(table(spark, tables, "embeddings"), least_cosine=0.95)


def aligned_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How a byte-level vocabulary and a vocabulary of pieces cut every text."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_texts(table(spark, tables, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
