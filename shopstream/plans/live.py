"""Live jobs: the message stream, and reports over history plus stream.

Every streaming job here runs its queries with an ``availableNow`` trigger:
it processes what the feed holds, commits, and stops, then returns the table
it maintains. Run with a processing-time trigger through
``shopstream.streaming.ingest`` to keep the tables current instead. Each run
writes to its own folder under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.functions.messages import parse_sale_messages, valid_sales
from shopstream.operators import baskets, forecast, reports
from shopstream.operators import stock as stock_ops
from shopstream.operators.sales import to_fact
from shopstream.plans.backfill import backfill_history, history_units
from shopstream.plans.inputs import complete_history, history_fact, history_sales, movements, period, stock
from shopstream.session import materialize, parallelism, run_folder, use_wall_clock
from shopstream.sinks.parts import read_snapshot
from shopstream.sinks.serving import (
    ParquetStore,
    read_sales_table,
    read_sales_totals,
    read_stocks_table,
)
from shopstream.sources.messages import read_message_stream, table_message_source
from shopstream.sources.tables import read_sale_messages
from shopstream.streaming import ingest as streams
from shopstream.streaming.exports import read_export_stream, stream_export_rejects


def _catch_up(store: ParquetStore, spark: SparkSession) -> streams.StreamSettings:
    """Settings of a catch-up run.

    State holds one key per product, day or month, so its partitions follow
    the cluster's parallelism rather than the shuffle setting sized for raw
    data. Query names carry the run folder's name, so runs started side by
    side in one session do not clash.
    """
    run = store.root.rstrip("/").rsplit("/", 1)[-1][:12]
    return streams.StreamSettings(
        store=store, trigger=streams.CATCH_UP, state_partitions=parallelism(spark), name_prefix=f"{run}_"
    )


def _settings(spark: SparkSession, job: str, root: str | None) -> streams.StreamSettings:
    use_wall_clock(spark)
    return _catch_up(ParquetStore(root or run_folder(spark, job)), spark)


def _parsed_feed(spark: SparkSession, tables: str) -> DataFrame:
    return streams.parsed_messages(read_message_stream(spark, table_message_source(tables)))


def _run(spark: SparkSession, queries) -> None:
    streams.await_all(spark, list(queries))


def ingest_sale_stream(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Run the full ingestion over the feed and return the live sales table."""
    settings = _settings(spark, "ingest_sale_stream", root)
    feed = read_message_stream(spark, table_message_source(tables))
    _run(spark, streams.ingest(spark, feed, settings, lambda: stock(spark, tables)))
    return read_sales_table(spark, settings.store)


def stream_sales_archive(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    settings = _settings(spark, "stream_sales_archive", root)
    _run(spark, [streams.archive_sales_stream(_parsed_feed(spark, tables), settings)])
    return spark.read.schema(schemas.SALES).parquet(settings.store.path("sales_archive"))


def stream_message_rejects(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    settings = _settings(spark, "stream_message_rejects", root)
    _run(spark, [streams.stream_message_rejects(_parsed_feed(spark, tables), settings)])
    return spark.read.schema(schemas.MESSAGE_REJECTS).parquet(settings.store.path("message_rejects"))


def stream_stock_positions(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Running units per stocked product from the feed alone, as the stocks snapshot."""
    settings = _settings(spark, "stream_stock_positions", root)
    _run(spark, [streams.stream_stock_table(_parsed_feed(spark, tables), settings, lambda: stock(spark, tables))])
    return read_stocks_table(spark, settings.store)


def stream_low_stock(
    spark: SparkSession, tables: str, threshold: float = stock_ops.DEFAULT_THRESHOLD, root: str | None = None
) -> DataFrame:
    """Low-stock alert over the feed's running positions."""
    return stock_ops.low_stock(stream_stock_positions(spark, tables, root), threshold)


def _snapshot_job(spark: SparkSession, tables: str, job: str, root: str | None, build) -> DataFrame:
    settings = _settings(spark, job, root)
    aggregate = build(_parsed_feed(spark, tables))
    _run(spark, [streams.stream_snapshot(aggregate, settings, job)])
    return read_snapshot(spark, settings.store.path(job))


def stream_daily_sales(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Daily totals of the feed, kept in streaming state across batches and restarts."""
    return _snapshot_job(
        spark, tables, "stream_daily_sales", root,
        lambda parsed: reports.sales_by_period(to_fact(valid_sales(parsed)), "day"),
    )


def stream_units_by_product_month(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    return _snapshot_job(
        spark, tables, "stream_units_by_product_month", root,
        lambda parsed: reports.units_by_product_month(to_fact(valid_sales(parsed))),
    )


def stream_message_quality(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Messages counted by parse outcome."""
    return _snapshot_job(
        spark, tables, "stream_message_quality", root,
        lambda parsed: parsed.groupBy("Outcome").agg(F.count(F.lit(1)).cast("bigint").alias("Row_Count")),
    )


def stream_console_preview(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Print each micro-batch of fact rows; returns the fact rows the stream printed from."""
    settings = _settings(spark, "stream_console_preview", root)
    _run(spark, [streams.console_stream(_parsed_feed(spark, tables), settings)])
    return to_fact(valid_sales(parse_sale_messages(read_sale_messages(spark, tables))))


def build_serving_store(
    spark: SparkSession, tables: str, store: ParquetStore, sales: bool = True, stocks: bool = True
) -> None:
    """Backfill the history, then ingest the whole feed on top of it.

    ``sales`` builds the sales table (backfilled rows plus the live stream's),
    ``stocks`` the stocks table (history totals plus live totals, one row per
    stocked product). Only the streams those tables need are started; the
    full set of outputs is ``shopstream.streaming.ingest.ingest``.
    """
    backfill_history(spark, tables, store, sales_table=sales, stocks_table=stocks)
    settings = _catch_up(store, spark)
    parsed = _parsed_feed(spark, tables)
    queries = []
    if sales:
        queries.append(streams.stream_sales_table(parsed, settings))
    if stocks:
        queries.append(
            streams.stream_stock_table(
                parsed, settings, lambda: stock(spark, tables), lambda: history_units(spark, store)
            )
        )
    _run(spark, queries)


def _serving(
    spark: SparkSession, job: str, tables: str, root: str | None, sales: bool = True, stocks: bool = True
) -> ParquetStore:
    use_wall_clock(spark)
    store = ParquetStore(root or run_folder(spark, job))
    build_serving_store(spark, tables, store, sales, stocks)
    return store


def combined_stock_positions(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The stocks table counting backfilled history and live sales together."""
    store = _serving(spark, "combined_stock_positions", tables, root, sales=False)
    return read_stocks_table(spark, store)


def live_low_stock(
    spark: SparkSession, tables: str, threshold: float = stock_ops.DEFAULT_THRESHOLD, root: str | None = None
) -> DataFrame:
    store = _serving(spark, "live_low_stock", tables, root, sales=False)
    return stock_ops.low_stock(read_stocks_table(spark, store), threshold)


def live_sales_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue of every product over history and feed; nothing is copied to sum them up."""
    return reports.sales_by_product(archived_fact(spark, tables))


def live_top_products_by_month(spark: SparkSession, tables: str, n: int = 1) -> DataFrame:
    return reports.top_products_by_month(archived_fact(spark, tables), n)


def live_monthly_sales(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Revenue per month from the daily sums that every load and micro-batch leaves; the sales themselves are not read again."""
    store = _serving(spark, "live_monthly_sales", tables, root, stocks=False)
    return reports.sales_by_period(read_sales_totals(spark, store), "month")


def live_refill_by_month(
    spark: SparkSession, tables: str, n: int = 5, threshold: float = stock_ops.DEFAULT_THRESHOLD
) -> DataFrame:
    return reports.refill_by_month(archived_fact(spark, tables), stock(spark, tables), n, threshold)


def feed_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Sale lines of every valid feed message, read as a batch."""
    use_wall_clock(spark)
    return valid_sales(parse_sale_messages(read_sale_messages(spark, tables)))


def archived_fact(spark: SparkSession, tables: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """History and every valid feed message as fact rows, read as a batch; only those of a period, if given."""
    feed = to_fact(feed_sales(spark, tables))
    if first is not None:
        feed = feed.where(F.col("Date") >= F.lit(first))
    if last is not None:
        feed = feed.where(F.col("Date") <= F.lit(last))
    return history_fact(spark, tables, first, last).unionByName(feed)


def product_sales_for_period(
    spark: SparkSession, tables: str, periods: Sequence[str] = ("2024", "2024-12", "2024-12-24")
) -> DataFrame:
    """Revenue and units per product for each chosen year, month or day, over history and feed.

    Sales are summed per day and product first, so that further periods cost little.
    """
    days = [period(p) for p in periods]
    fact = archived_fact(spark, tables, min(d[0] for d in days), max(d[1] for d in days))
    inside = [F.when(F.col("Date").between(F.lit(first), F.lit(last)), F.lit(p)) for p, (first, last) in zip(periods, days)]
    daily = fact.groupBy("Date", "Product").agg(F.sum("Sales").alias("Sales"), F.sum("Quantity_Sold").alias("Units"))
    chosen = daily.withColumn("Period", F.explode(F.array_compact(F.array(*inside))))
    return chosen.groupBy("Period", "Product").agg(
        F.sum("Sales").cast("decimal(18,2)").alias("Total_Sales"), F.sum("Units").cast("bigint").alias("Units_Sold")
    )


def sales_by_period_for_day(spark: SparkSession, tables: str, day: str = "2024-12-24") -> DataFrame:
    """Total sales of one day over history and feed; 0.00 when it has none."""
    chosen = period(day)
    total = reports.total_sales(archived_fact(spark, tables, *chosen))
    return total.select(F.lit(chosen[0]).alias("Date"), "Total_Sales")


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of products that share a sale, over all of history and feed; see ``baskets.pairs``."""
    return baskets.pairs(history_sales(spark, tables).unionByName(feed_sales(spark, tables)))


def _monthly_fact(spark: SparkSession, tables: str, last: date | None) -> DataFrame:
    """Units of history and feed per product and month, up to a day; kept once for jobs that read them in several passes."""
    return materialize(
        archived_fact(spark, tables, last=last).where("Date is not null").groupBy("Product", "Year", "Month")
        .agg(F.sum("Quantity_Sold").alias("Quantity_Sold"), F.max("Date").alias("Date"))
    )


def refill_ahead_by_month(
    spark: SparkSession, tables: str, month: str = "2025-01", n: int = 5, threshold: float = stock_ops.DEFAULT_THRESHOLD
) -> DataFrame:
    """Refill advice for every month before ``month``, and from a forecast for that month itself."""
    first, _ = period(month)
    fact = _monthly_fact(spark, tables, first - timedelta(days=1))
    return forecast.refill_with_next_month(fact, stock(spark, tables), first.year, first.month, n, threshold)


def stock_on_hand_by_month(spark: SparkSession, tables: str, first: str = "2023-01", last: str = "2024-12") -> DataFrame:
    """Opening stock, deliveries and sales replayed month by month; see ``stock.on_hand_by_month``."""
    (start, _), (final, _) = period(first), period(last)
    return stock_ops.on_hand_by_month(archived_fact(spark, tables), stock(spark, tables), movements(spark, tables), start, final)


def refill_orders(spark: SparkSession, tables: str, month: str = "2025-01") -> DataFrame:
    """Units of each product to order for ``month``, from what is on hand before it and the demand forecast for it."""
    first, _ = period(month)
    fact = _monthly_fact(spark, tables, first - timedelta(days=1))
    target = first.year * 12 + first.month - 1
    expected = forecast.replayed_forecasts(fact, target, target).select("Product", "Forecast_Units")
    on_hand = stock_ops.on_hand(fact, stock(spark, tables), movements(spark, tables, before=first))
    return stock_ops.orders(on_hand, expected)


def forecast_accuracy(spark: SparkSession, tables: str, first: str = "2024-07", last: str = "2024-12") -> DataFrame:
    """The demand forecast of each month from ``first`` to ``last``, beside what then sold and what the month before had sold."""
    (start, _), (final, end) = period(first), period(last)
    replayed = forecast.replayed_forecasts(
        archived_fact(spark, tables, last=end), start.year * 12 + start.month - 1, final.year * 12 + final.month - 1
    )
    return replayed.select("Year", "Month", "Product", "Actual_Units", "Last_Month_Units", "Forecast_Units")


def unstocked_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Products sold in history or feed that the stock table does not know, with the stocked name probably meant."""
    sales = complete_history(spark, tables).unionByName(feed_sales(spark, tables))
    return stock_ops.unstocked_products(stock_ops.units_by_product(sales), stock(spark, tables))


def export_rejects_of_folder(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quarantine the invalid lines of the export files in ``folder``, file by file; a second run on ``root`` reads only new files."""
    settings = _settings(spark, "export_rejects_of_folder", root)
    _run(spark, [stream_export_rejects(read_export_stream(spark, folder), settings)])
    return spark.read.schema(schemas.EXPORT_REJECTS).parquet(settings.store.path("export_rejects"))


def product_demand_forecast(
    spark: SparkSession, tables: str, window: int = forecast.DEFAULT_WINDOW, last: date | None = None
) -> DataFrame:
    """Next month's units per product from history and feed, with refill-ahead flags.

    Sales after ``last`` are ignored: give today's date, so that a sale with a mistyped date does not move the forecast.
    """
    fact = _monthly_fact(spark, tables, last)
    predicted = forecast.forecast_units(fact, window)
    units = stock_ops.units_by_product(fact)
    position = stock_ops.positions_from_units(units, stock(spark, tables))
    return forecast.refill_ahead(predicted, position)


def stock_cover_days(
    spark: SparkSession, tables: str, days: int = forecast.DEFAULT_COVER_DAYS, last: date | None = None
) -> DataFrame:
    """Days of stock left per stocked product at the last four weeks' selling rate.

    Two passes read the sales, so they are summed per product and day and kept once. Sales after ``last`` are ignored: give
    today's date, so that a sale with a mistyped date does not move the four weeks.
    """
    fact = materialize(archived_fact(spark, tables, last=last).groupBy("Product", "Date").agg(F.sum("Quantity_Sold").alias("Quantity_Sold")))
    return forecast.stock_cover(fact, stock(spark, tables), days)
