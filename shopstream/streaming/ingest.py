"""Live ingestion: one message feed fanned out to the serving tables.

``ingest`` keeps four outputs of the same feed, each resuming from saved
progress after a stop:

* the archive of parsed valid sales (append);
* the live part of the serving ``sales`` table (append; a replayed
  micro-batch adds nothing), with its sums per day and product;
* the quarantine of invalid messages with their reason (append);
* the ``stocks`` snapshot: running units per product, kept in state keyed by
  product alone, joined with the *current* stock levels in each batch, so a
  level changed between runs updates the product's row instead of adding one.

By default the three append outputs share one query that reads and parses
each micro-batch once and writes every output under a per-batch folder
(``fan_out_stream``); each can also run as its own query.

Late and repeated messages are always accepted, as the shop's feed has no
event-time cut-off: a late sale is filed under its own date and a redelivered
message counts again. State grows with the number of products, not with the
number of sales.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopstream import schemas
from shopstream.functions.messages import message_rejects, parse_sale_messages, valid_sales
from shopstream.operators.sales import to_fact
from shopstream.operators.stock import add_units, positions_from_units
from shopstream.sinks.parts import read_snapshot, remove_own, write_snapshot
from shopstream.sinks.serving import (
    JdbcStore,
    ParquetStore,
    append_batch_once,
    load_sales_table,
    load_stock_table,
)

LIVE_UNITS = "live_units"
#: Snapshots that a running query keeps for readers that have begun with them.
KEPT_SNAPSHOTS = 20

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CATCH_UP = {"availableNow": True}


@dataclass(frozen=True)
class StreamSettings:
    """Where and how often the ingestion queries write.

    ``trigger`` is passed to ``DataStreamWriter.trigger``: every five seconds
    by default, or ``{"availableNow": True}`` to catch up and stop.
    ``state_partitions`` sets the number of state-store partitions of the
    stateful queries; it is fixed when a checkpoint is first created, so size
    it for the number of keys (products, days) the state will hold.
    ``rocksdb_state`` keeps that state in RocksDB on local disk instead of the
    executors' heap, for catalogues too large to hold in memory.
    With ``jdbc`` set, the ``sales`` and ``stocks`` tables are written to
    that database instead of ``store``, which still holds the checkpoints,
    the archive and the quarantine; ``stream_id`` tags the rows appended to
    the sales table so replayed batches are recognised. A new checkpoint needs a new ``stream_id``, as its batches count from 0 again.
    """

    store: ParquetStore
    trigger: dict | None = None
    archive_format: str = "parquet"
    archive_options: dict | None = None
    name_prefix: str = ""
    state_partitions: int | None = None
    rocksdb_state: bool = False
    jdbc: JdbcStore | None = None
    stream_id: str = "live"

    def trigger_args(self) -> dict:
        return dict(self.trigger or DEFAULT_TRIGGER)

    def query_name(self, name: str) -> str:
        return f"{self.name_prefix}{name}"


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate every message; see ``shopstream.functions.messages``."""
    return parse_sale_messages(messages)


def archive_sales_stream(parsed: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Append parsed, untransformed valid sales to the archive store."""
    writer = (
        valid_sales(parsed)
        .writeStream.queryName(settings.query_name("sales_archive"))
        .format(settings.archive_format)
        .outputMode("append")
        .option("checkpointLocation", settings.store.checkpoint("sales_archive"))
        .options(**(settings.archive_options or {}))
        .trigger(**settings.trigger_args())
    )
    if settings.archive_format in ("parquet", "json", "orc"):
        writer = writer.option("path", settings.store.path("sales_archive"))
    return writer.start()


def append_sales(fact: DataFrame, batch_id: int, settings: StreamSettings) -> None:
    """Add one micro-batch to the sales table, unless it is there already."""
    if settings.jdbc is not None:
        append_batch_once(fact, batch_id, settings.jdbc, settings.stream_id)
    else:
        load_sales_table(fact, settings.store, f"{settings.stream_id}-{batch_id:012d}")


def stream_sales_table(parsed: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Append fact rows of valid messages to the sales table."""
    return (
        to_fact(valid_sales(parsed))
        .writeStream.queryName(settings.query_name("live_sales"))
        .outputMode("append")
        .foreachBatch(lambda batch, batch_id: append_sales(batch, batch_id, settings))
        .option("checkpointLocation", settings.store.checkpoint("live_sales"))
        .trigger(**settings.trigger_args())
        .start()
    )


def stream_message_rejects(parsed: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Write every invalid message, with its text and reason, to the quarantine as it arrives."""
    return (
        message_rejects(parsed)
        .writeStream.queryName(settings.query_name("message_rejects"))
        .format("parquet")
        .outputMode("append")
        .option("path", settings.store.path("message_rejects"))
        .option("checkpointLocation", settings.store.checkpoint("message_rejects"))
        .trigger(**settings.trigger_args())
        .start()
    )


def running_units(sales: DataFrame) -> DataFrame:
    """Units sold per product since the stream began (state keyed by product)."""
    return (
        sales.where(F.col("Product").isNotNull())
        .groupBy("Product")
        .agg(F.sum("Quantity_Sold").cast("bigint").alias("Total_Quantity_Sold"))
    )


def snapshot_writer(table: str) -> Callable[[DataFrame], None]:
    """Writes snapshots of a table and removes its own older ones."""
    written: list[str] = []

    def write(rows: DataFrame) -> None:
        written.append(write_snapshot(rows, table))
        if len(written) > KEPT_SNAPSHOTS:
            remove_own(rows.sparkSession, written.pop(0))

    return write


def stream_snapshot(
    aggregate: DataFrame,
    settings: StreamSettings,
    name: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    replace: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Keep table ``name`` equal to the latest complete result of a streaming aggregate.

    Each micro-batch writes the full snapshot beside the last one, and readers change over once it is whole;
    replaying a batch writes the same rows again. ``replace`` writes the snapshot elsewhere
    (for instance a JDBC table) instead of the Parquet folder ``name``.
    """
    keep = snapshot_writer(settings.store.path(name))

    def write(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish is not None else batch
        (replace or keep)(result)

    writer = (
        aggregate.writeStream.queryName(settings.query_name(name))
        .outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", settings.store.checkpoint(name))
        .trigger(**settings.trigger_args())
    )
    return start_stateful(writer, settings, aggregate.sparkSession)


def start_stateful(writer: DataStreamWriter, settings: StreamSettings, spark: SparkSession) -> StreamingQuery:
    """Start a query with the state partitions and state store of ``settings``."""
    # A streaming query copies the session settings when it starts, and a
    # stateful query keeps its partitioning and state store for the life of
    # its checkpoint; set them for this start only.
    confs = {}
    if settings.state_partitions is not None:
        confs["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    if settings.rocksdb_state:
        confs["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
    previous = {key: spark.conf.get(key, None) for key in confs}
    for key, value in confs.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def live_units(spark: SparkSession, store: ParquetStore) -> DataFrame:
    """Units per product that the stream has counted so far; none before its first batch."""
    return read_snapshot(spark, store.path(LIVE_UNITS), schemas.UNITS)


def stream_stock_table(
    parsed: DataFrame,
    settings: StreamSettings,
    read_stock: Callable[[], DataFrame],
    opening_units: Callable[[], DataFrame] | None = None,
    table: str = "stocks",
) -> StreamingQuery:
    """Keep the ``stocks`` table as a complete snapshot of running positions.

    ``read_stock`` is called in every micro-batch, so the latest stock levels
    apply. ``opening_units`` adds totals loaded before the stream began, such
    as the backfilled history's. The stream's own totals are kept as ``live_units``, so that
    the table can be built again when no new message comes.
    """

    keep = snapshot_writer(settings.store.path(LIVE_UNITS))

    def finish(units: DataFrame) -> DataFrame:
        keep(units)
        units = live_units(units.sparkSession, settings.store)
        totals = units if opening_units is None else add_units(units, opening_units())
        return positions_from_units(totals, read_stock()).select(*schemas.POSITION.fieldNames())

    target = settings.jdbc

    def write(snapshot: DataFrame) -> None:
        load_stock_table(snapshot, target)

    return stream_snapshot(
        running_units(valid_sales(parsed)), settings, table, finish, write if target is not None else None
    )


def console_stream(parsed: DataFrame, settings: StreamSettings, rows: int = 20) -> StreamingQuery:
    """Print the first ``rows`` fact rows of each micro-batch, untruncated, for debugging; only these reach the driver."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(rows, truncate=False)

    return (
        to_fact(valid_sales(parsed))
        .writeStream.queryName(settings.query_name("console"))
        .outputMode("append")
        .foreachBatch(show)
        .option("checkpointLocation", settings.store.checkpoint("console"))
        .trigger(**settings.trigger_args())
        .start()
    )


def fan_out_stream(parsed: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Write the archive, the live sales rows and the quarantine from one read of the feed.

    Each micro-batch is read and parsed once and kept while the three outputs
    are written. The archive and the quarantine of batch ``n`` go to their own ``batch=n``
    folder in overwrite mode, so a replayed batch replaces exactly what it
    wrote before; the sales table keeps a batch that it already has.
    """
    store = settings.store

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"batch={batch_id}"
        batch.persist()
        try:
            sales = valid_sales(batch)
            sales.write.mode("overwrite").parquet(f"{store.path('sales_archive')}/{part}")
            append_sales(to_fact(sales), batch_id, settings)
            message_rejects(batch).write.mode("overwrite").parquet(f"{store.path('message_rejects')}/{part}")
        finally:
            batch.unpersist()

    return (
        parsed.writeStream.queryName(settings.query_name("fan_out"))
        .outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", store.checkpoint("fan_out"))
        .trigger(**settings.trigger_args())
        .start()
    )


def ingest(
    spark: SparkSession,
    messages: DataFrame,
    settings: StreamSettings,
    read_stock: Callable[[], DataFrame],
    opening_units: Callable[[], DataFrame] | None = None,
    console: bool = False,
    single_reader: bool = True,
) -> list[StreamingQuery]:
    """Start the archive, sales, quarantine and stocks outputs over one feed.

    With ``single_reader`` (the default) the three append outputs share one
    query, so the feed is read and parsed twice in all (once more for the
    stateful stocks query) instead of four times; otherwise each output is
    its own query with Spark's file sink.
    """
    parsed = parsed_messages(messages)
    if single_reader:
        queries = [fan_out_stream(parsed, settings)]
    else:
        queries = [
            archive_sales_stream(parsed, settings),
            stream_sales_table(parsed, settings),
            stream_message_rejects(parsed, settings),
        ]
    queries.append(stream_stock_table(parsed, settings, read_stock, opening_units))
    if console:
        queries.append(console_stream(parsed, settings))
    return queries


def await_all(spark: SparkSession, queries: list[StreamingQuery], every: float = 0.2) -> None:
    """Wait for these queries; when one fails, stop the others and raise its error.

    Each query is asked on its own, so other streams of the session neither end the wait nor are stopped.
    """
    try:
        while any([not q.awaitTermination(every) for q in queries]):
            pass
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
