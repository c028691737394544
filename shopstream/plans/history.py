"""Jobs over the prepared sales history: the dashboard's reports and checks.

Each job takes the Spark session and the folder holding the shop's tables and
returns a DataFrame; nothing is collected except where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import ordering, profile, reports
from shopstream.operators import stock as stock_ops
from shopstream.plans.inputs import complete_history, history_fact, history_sales, period
from shopstream.session import run_folder, use_wall_clock
from shopstream.sinks.files import write_stock_csv
from shopstream.sources.files import read_stock_csv
from shopstream.sources.tables import read_sale_history

HISTORY_MEASURES = ("quantity_sold", "each_price", "sales")


def total_sales(spark: SparkSession, tables: str) -> DataFrame:
    """The Total Sales figure over the whole history."""
    return reports.total_sales(history_fact(spark, tables))


def total_sales_for_month(spark: SparkSession, tables: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Total Sales of one month picked with the date filter (March 2024 by default)."""
    return reports.total_sales_for_month(history_fact(spark, tables, *period(f"{year}-{month}")), year, month)


def daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    return reports.sales_by_period(history_fact(spark, tables), "day")


def monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    return reports.sales_by_period(history_fact(spark, tables), "month")


def yearly_sales(spark: SparkSession, tables: str) -> DataFrame:
    return reports.sales_by_period(history_fact(spark, tables), "year")


def sales_by_product(spark: SparkSession, tables: str) -> DataFrame:
    return reports.sales_by_product(history_fact(spark, tables))


def top_ten_products(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return reports.top_products(history_fact(spark, tables), n)


def top_products_by_month(spark: SparkSession, tables: str, n: int = 1) -> DataFrame:
    return reports.top_products_by_month(history_fact(spark, tables), n)


def units_by_product_month(spark: SparkSession, tables: str) -> DataFrame:
    return reports.units_by_product_month(history_fact(spark, tables))


def units_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Units per product over complete history lines, the basis for sizing stock."""
    return stock_ops.units_by_product(complete_history(spark, tables))


def max_units_sold(spark: SparkSession, tables: str) -> DataFrame:
    return stock_ops.max_units_sold(complete_history(spark, tables))


def derive_stock_levels(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Make the opening stock table, write it as CSV and read it back.

    Every product that sold gets one common level: the best seller's total
    rounded up to a multiple of 1000.
    """
    derived = stock_ops.derive_stock(complete_history(spark, tables))
    path = output or f"{run_folder(spark, 'derive_stock_levels')}/stock_quantity"
    write_stock_csv(derived, path)
    return read_stock_csv(spark, path)


def _history_rows(spark: SparkSession, tables: str) -> DataFrame:
    use_wall_clock(spark)
    return read_sale_history(spark, tables)


# Sale time first, then every other column, so the order is total.
HISTORY_ORDER = ("sale_date", "sale_id", "product", "quantity_sold", "each_price", "sales")


def first_sales_rows(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The first ``n`` history rows in sale-time order (unknown times last)."""
    return ordering.first_rows(_history_rows(spark, tables), n, HISTORY_ORDER)


def last_sales_rows(spark: SparkSession, tables: str, n: int = 5) -> DataFrame:
    """The last ``n`` history rows in the same order, returned in that order."""
    return ordering.last_rows(_history_rows(spark, tables), n, HISTORY_ORDER)


def history_describe_numeric(spark: SparkSession, tables: str) -> DataFrame:
    return profile.describe_numeric(_history_rows(spark, tables), ("sale_id",) + HISTORY_MEASURES)


def history_column_info(spark: SparkSession, tables: str) -> DataFrame:
    return profile.column_info(_history_rows(spark, tables))


def history_correlations(spark: SparkSession, tables: str) -> DataFrame:
    return profile.correlations(_history_rows(spark, tables), HISTORY_MEASURES)


def history_duplicate_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profile.duplicate_counts(_history_rows(spark, tables))


def quantity_histogram(spark: SparkSession, tables: str, bins: int = 10) -> DataFrame:
    rows = _history_rows(spark, tables)
    return profile.equal_width_histogram(rows, F.col("quantity_sold"), bins)


def price_histogram(spark: SparkSession, tables: str, bins: int = 20) -> DataFrame:
    """Unit prices at cents in equal-width bins; bin edges are computed on cents."""
    rows = history_sales(spark, tables)
    cents = (F.col("Each_Price") * 100).cast("bigint")
    return profile.equal_width_histogram(rows, cents, bins, scale=100)


def approx_history_quartiles(spark: SparkSession, tables: str) -> DataFrame:
    return profile.approx_quartiles(_history_rows(spark, tables), HISTORY_MEASURES)
