"""Batch backfill of the serving tables and the message producer's bulk publish.

``backfill`` adds the prepared sales history to the ``sales`` table with
calendar columns and replaces the ``stocks`` table with units per stocked
product. It also keeps the history's units per product (stocked or not) as
the opening totals a live stream starts from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators.sales import complete_lines, incomplete_lines, to_fact
from shopstream.operators.stock import add_units, positions_from_units, units_by_product
from shopstream.plans.inputs import history_sales, stock
from shopstream.session import run_folder
from shopstream.sinks.catalog import create_serving_database, described, fill_by_name
from shopstream.sinks.messages import FileTopic, publish_sales
from shopstream.sinks.parts import read_parts, write_part
from shopstream.sinks.serving import (
    ParquetStore,
    ensure_serving_tables,
    load_sales_table,
    load_stock_table,
    read_sales_table,
    read_stocks_table,
)
from shopstream.streaming.ingest import live_units

HISTORY_UNITS = "history_units"
HISTORY_REJECTS = "history_rejects"


def backfill(
    spark: SparkSession,
    sales: DataFrame,
    read_stock: Callable[[], DataFrame],
    store: ParquetStore,
    load: str,
    sales_table: bool = True,
    stocks_table: bool = True,
) -> None:
    """Add sale lines to the serving tables under the name ``load``.

    Lines with a null field go to the ``history_rejects`` table instead of the
    sales table. Each load adds to earlier ones, and one that is there already adds nothing, so a rerun leaves every table the same. The
    loads' units per product are kept as ``history_units``, the opening totals
    of a live stream, and units that a stream has counted before stay in the stocks table. ``sales_table`` and ``stocks_table``
    choose which side to load.
    """
    ensure_serving_tables(spark, store)
    complete = complete_lines(sales)
    if sales_table:
        load_sales_table(to_fact(complete), store, load)
        write_part(incomplete_lines(sales), store.path(HISTORY_REJECTS), load)
    if stocks_table:
        write_part(units_by_product(complete), store.path(HISTORY_UNITS), load)
        units = add_units(history_units(spark, store), live_units(spark, store))
        load_stock_table(positions_from_units(units, read_stock()), store)


def history_units(spark: SparkSession, store: ParquetStore) -> DataFrame:
    """Backfilled units per product, the opening totals of the live stream."""
    loads = read_parts(spark, store.path(HISTORY_UNITS), schemas.UNITS)
    return loads.groupBy("Product").agg(F.sum("Total_Quantity_Sold").alias("Total_Quantity_Sold"))


def backfill_history(
    spark: SparkSession, tables: str, store: ParquetStore, sales_table: bool = True, stocks_table: bool = True
) -> None:
    """Backfill the serving tables from the stored sales history."""
    backfill(spark, history_sales(spark, tables), lambda: stock(spark, tables), store, "history", sales_table, stocks_table)


def backfill_sales_table(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Backfill the serving tables from the history and return the sales table."""
    store = ParquetStore(root or run_folder(spark, "backfill_sales_table"))
    backfill_history(spark, tables, store)
    return read_sales_table(spark, store)


def backfill_stock_positions(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Backfill the stocks table from the history and return it."""
    store = ParquetStore(root or run_folder(spark, "backfill_stock_positions"))
    backfill_history(spark, tables, store, sales_table=False)
    return read_stocks_table(spark, store)


def publish_sale_messages(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Encode every history line as a keyless JSON message, publish it and read the topic back."""
    topic = FileTopic(root or f"{run_folder(spark, 'publish_sale_messages')}/topic")
    publish_sales(history_sales(spark, tables), topic)
    return topic.read(spark).selectExpr("CAST(value AS STRING) AS value")


def create_serving_tables(spark: SparkSession, tables: str, database: str = "sales_db") -> DataFrame:
    """Create the serving database and its tables if absent, fill them by name from history, and describe their columns.

    A session that has them already gets the same rows again in place of the old ones.
    """
    folder = run_folder(spark, "create_serving_tables")
    create_serving_database(spark, database, folder)
    complete = complete_lines(history_sales(spark, tables))
    fill_by_name(to_fact(complete), database, "sales", replace=True)
    fill_by_name(positions_from_units(units_by_product(complete), stock(spark, tables)), database, "stocks", replace=True)
    create_serving_database(spark, database, folder)
    return described(spark, database)
