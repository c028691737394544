"""Inputs shared by the jobs: the shop's tables turned into sale lines and stock.

Every job takes the folder holding the tables and pins the session to the
shop's wall clock first.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.sales import complete_lines, dated_lines, sales_from_history, to_fact
from shopstream.operators.stock import stock_table
from shopstream.session import use_wall_clock
from shopstream.sources.tables import read_sale_history, read_stock_levels, read_stock_movements


def history_sales(spark: SparkSession, tables: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """The sales history as sale lines, money at cents; only those from ``first`` to ``last``, if given.

    The dates are compared with the stored column, so that the scan skips what lies outside.
    """
    use_wall_clock(spark)
    history = read_sale_history(spark, tables)
    if first is not None:
        history = history.where(F.col("sale_date") >= F.lit(first.isoformat()).cast("timestamp_ntz"))
    if last is not None:
        history = history.where(F.col("sale_date") < F.lit((last + timedelta(days=1)).isoformat()).cast("timestamp_ntz"))
    return sales_from_history(history)


def complete_history(spark: SparkSession, tables: str) -> DataFrame:
    """History lines with no null field: the basis of stock totals."""
    return complete_lines(history_sales(spark, tables))


def history_fact(spark: SparkSession, tables: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """History lines with a known sale time, as dated fact rows."""
    return to_fact(dated_lines(history_sales(spark, tables, first, last)))


def period(text: str) -> tuple[date, date]:
    """First and last day of a year (``2024``), a month (``2024-12``) or a day (``2024-12-24``)."""
    year, month, day = (*map(int, text.split("-")), 0, 0)[:3]
    if day:
        return date(year, month, day), date(year, month, day)
    last = date(year + (month in (0, 12)), month % 12 + 1 if month else 1, 1) - timedelta(days=1)
    return date(year, month or 1, 1), last


def stock(spark: SparkSession, tables: str) -> DataFrame:
    """One level per stocked product from the stock table."""
    use_wall_clock(spark)
    return stock_table(read_stock_levels(spark, tables))


def movements(spark: SparkSession, tables: str, before: date | None = None) -> DataFrame:
    """Units put in stock or sent back, per product and day; rows with a null are ignored and a movement booked twice counts once."""
    use_wall_clock(spark)
    booked = read_stock_movements(spark, tables)
    if before is not None:
        booked = booked.where(F.col("movement_date") < F.lit(before))
    return booked.dropna(how="any").distinct().select(F.col("product").alias("Product"), F.col("movement_date").alias("Date"), F.col("units").alias("Units_In"))
