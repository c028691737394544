"""The serving tables the dashboard reads: ``sales`` and ``stocks``.

Two stores are supported:

* ``ParquetStore`` (the default): a folder per table. Every load and every
  micro-batch adds a part of its own to the ``sales`` table (see ``shopstream.sinks.parts``), and writing one
  again adds nothing. Rows lie in folders by ``Year`` and ``Month``, so a date filter
  prunes whole folders. Beside it, ``sales_totals`` holds each part's sums per day and
  product, which the dashboard adds up instead of reading every sale. The ``stocks`` table is a snapshot.
* ``JdbcStore``: a relational database reached over JDBC, as the shop's
  dashboard uses. Text columns are declared ``VARCHAR`` of a given width.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.sinks.parts import merge_parts, part_folder, read_parts, read_snapshot, write_part, write_snapshot

FACT_PARTITIONS = ("Year", "Month")


@dataclass(frozen=True)
class ParquetStore:
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{query}"


@dataclass(frozen=True)
class JdbcStore:
    url: str
    properties: dict = field(default_factory=dict)
    text_width: int = 40

    def column_types(self) -> str:
        return f"Product VARCHAR({self.text_width})"


# Over JDBC the sales table also records which stream batch wrote a row.
BATCH_TAGS = "Stream_ID string, Batch_ID bigint"


def _with_batch_tags(fact: DataFrame) -> DataFrame:
    return fact.select(*schemas.FACT.fieldNames()).withColumns(
        {"Stream_ID": F.lit(None).cast("string"), "Batch_ID": F.lit(None).cast("bigint")}
    )


def ensure_serving_tables(spark: SparkSession, store: ParquetStore | JdbcStore) -> None:
    """Create the ``sales`` and ``stocks`` tables if they do not exist yet."""
    for table, schema in (("sales", schemas.FACT), ("stocks", schemas.POSITION)):
        empty = spark.createDataFrame([], schema)
        if isinstance(store, JdbcStore):
            if table == "sales":
                empty = _with_batch_tags(empty)
            (
                empty.write.mode("ignore")
                .option("createTableColumnTypes", store.column_types())
                .jdbc(store.url, table, properties=store.properties)
            )
        elif table == "sales":
            write_part(empty, store.path(table), "created", FACT_PARTITIONS)
        elif read_stocks_table(spark, store).isEmpty():
            write_snapshot(empty, store.path(table))


def daily_totals(fact: DataFrame) -> DataFrame:
    """Partial sums of sale lines: one row per day and product. Sums of sums give every dashboard total."""
    return fact.groupBy("Date", "Product").agg(
        F.sum("Sales").cast("decimal(18,2)").alias("Sales"), F.sum("Quantity_Sold").cast("bigint").alias("Quantity_Sold")
    )


def load_sales_table(fact: DataFrame, store: ParquetStore | JdbcStore, load: str) -> None:
    """Add fact rows to the ``sales`` table, and their daily sums to ``sales_totals``.

    ``load`` names this set of rows. A load that the table already has is not added again, so a failed job can simply
    be repeated; other loads and the live stream's rows stay. Over JDBC rows carry the name, and missing ones are completed.
    """
    rows = fact.select(*schemas.FACT.fieldNames())
    if isinstance(store, JdbcStore):
        append_batch_once(rows, 0, store, load)
        return
    spark, table = fact.sparkSession, store.path("sales")
    write_part(rows, table, load, FACT_PARTITIONS)
    # The sums come from the written rows, so the lines are prepared once.
    if folder := part_folder(spark, table, load):
        write_part(daily_totals(read_parts(spark, table, schemas.FACT, [folder])), store.path("sales_totals"), load)


def load_stock_table(position: DataFrame, store: ParquetStore | JdbcStore) -> None:
    """Replace the ``stocks`` table; readers see the old rows until the new ones are complete.

    Over JDBC the table is truncated rather than dropped, so its declared column types survive.
    """
    rows = position.select(*schemas.POSITION.fieldNames())
    if isinstance(store, JdbcStore):
        rows.write.mode("overwrite").option("truncate", "true").jdbc(store.url, "stocks", properties=store.properties)
    else:
        write_snapshot(rows, store.path("stocks"))


def append_batch_once(
    fact: DataFrame, batch_id: int, store: JdbcStore, stream_id: str, table: str = "sales"
) -> None:
    """Append one micro-batch of fact rows over JDBC so that a replay adds nothing.

    Sale lines have no key, so each row is tagged with the stream and batch it
    came from (``Stream_ID``, ``Batch_ID`` columns of the table). Rows already
    stored under the same tags are subtracted as a multiset before appending,
    which also completes a batch that was half written when a task failed.
    A new checkpoint must get a new ``stream_id``, as batch ids restart at 0.
    """
    spark = fact.sparkSession
    tagged = fact.select(*schemas.FACT.fieldNames()).withColumns(
        {"Stream_ID": F.lit(stream_id), "Batch_ID": F.lit(batch_id).cast("bigint")}
    )
    stored = (
        spark.read.jdbc(store.url, table, properties=store.properties)
        .where((F.col("Stream_ID") == stream_id) & (F.col("Batch_ID") == batch_id))
        .select(*tagged.columns)
    )
    missing = tagged.exceptAll(stored).persist()
    try:
        missing.write.mode("append").jdbc(store.url, table, properties=store.properties)
    finally:
        missing.unpersist()


def read_sales_table(spark: SparkSession, store: ParquetStore | JdbcStore) -> DataFrame:
    """The whole serving sales table: loaded history and the live stream's rows."""
    if isinstance(store, JdbcStore):
        return spark.read.jdbc(store.url, "sales", properties=store.properties).select(*schemas.FACT.fieldNames())
    return read_parts(spark, store.path("sales"), schemas.FACT).drop("part")


def read_sales_totals(spark: SparkSession, store: ParquetStore) -> DataFrame:
    """Sums per day and product, one row for each part of the sales table that has such sales, with the calendar columns of a sale line."""
    totals = read_parts(spark, store.path("sales_totals"), schemas.DAILY_TOTALS).drop("part")
    return totals.withColumns({"Day": F.dayofmonth("Date"), "Month": F.month("Date"), "Year": F.year("Date")})


def compact_sales(spark: SparkSession, store: ParquetStore) -> bool:
    """Merge the small files that loads and micro-batches leave in the sales table; False if there is nothing to merge.

    Readers see every row exactly once throughout, and streams may go on appending. The files merged stay on disk;
    remove them once no reader needs them.
    """
    merged = merge_parts(spark, store.path("sales"), schemas.FACT, FACT_PARTITIONS)
    return merge_parts(spark, store.path("sales_totals"), schemas.DAILY_TOTALS, summed=daily_totals) or merged


def read_stocks_table(spark: SparkSession, store: ParquetStore | JdbcStore) -> DataFrame:
    if isinstance(store, JdbcStore):
        return spark.read.jdbc(store.url, "stocks", properties=store.properties)
    return read_snapshot(spark, store.path("stocks"), schemas.POSITION)
