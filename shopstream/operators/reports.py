"""Dashboard reports over the serving sales table (``Fact`` rows).

Each function answers one of the shop's questions: sales by day, month and
year, which products bring the most, which sell best in which month, and what
to refill when. A month is always the pair (``Year``, ``Month``). Rows whose
date is unknown belong to no period and are left out.

Rankings aggregate first and rank the small aggregated table; a ``rank() <= n``
filter lets Spark cut each group to its top rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.money import money_total
from shopstream.operators.stock import DEFAULT_THRESHOLD, reaches_threshold

GRAINS = {
    "day": ("Date",),
    "month": ("Year", "Month"),
    "year": ("Year",),
}


def dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("Date").isNotNull())


def filter_period(
    fact: DataFrame, year: int | None = None, month: int | None = None, day: int | None = None
) -> DataFrame:
    """The dashboard's date filter: keep the rows of the given year, month and day."""
    cond = F.lit(True)
    for name, value in (("Year", year), ("Month", month), ("Day", day)):
        if value is not None:
            cond = cond & (F.col(name) == F.lit(value))
    return fact.where(cond)


def total_sales(fact: DataFrame) -> DataFrame:
    """One row: ``Total_Sales`` of every dated row, 0.00 when there is none."""
    return dated(fact).agg(
        F.coalesce(money_total(F.col("Sales")), F.lit(0).cast("decimal(18,2)")).alias("Total_Sales")
    )


def sales_by_period(fact: DataFrame, grain: str) -> DataFrame:
    """``Total_Sales`` per day, month or year."""
    keys = GRAINS[grain]
    return dated(fact).groupBy(*keys).agg(money_total(F.col("Sales")).alias("Total_Sales"))


def total_sales_for_month(fact: DataFrame, year: int, month: int) -> DataFrame:
    """Total sales of one month, as the dashboard's filter shows it."""
    total = total_sales(filter_period(fact, year=year, month=month))
    return total.select(
        F.lit(year).cast("int").alias("Year"), F.lit(month).cast("int").alias("Month"), "Total_Sales"
    )


def sales_by_product(fact: DataFrame, n: int | None = None) -> DataFrame:
    """Revenue per product, presented highest first; ``n`` keeps only the first ``n``."""
    ranked = (
        dated(fact)
        .groupBy("Product")
        .agg(money_total(F.col("Sales")).alias("Total_Sales"))
        .orderBy(F.desc("Total_Sales"), F.asc("Product"))
    )
    return ranked if n is None else ranked.limit(n)


def top_products(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, with their ``Position``."""
    by_product = (
        dated(fact).groupBy("Product").agg(money_total(F.col("Sales")).alias("Total_Sales"))
    )
    top = by_product.orderBy(F.desc("Total_Sales"), F.asc("Product")).limit(n)
    order = Window.orderBy(F.desc("Total_Sales"), F.asc("Product"))
    return top.select("Product", "Total_Sales", F.row_number().over(order).cast("int").alias("Position"))


def top_products_by_month(fact: DataFrame, n: int = 1) -> DataFrame:
    """Each month's highest-revenue products; ties at the cut are all kept."""
    monthly = (
        dated(fact)
        .groupBy("Year", "Month", "Product")
        .agg(money_total(F.col("Sales")).alias("Total_Sales"))
    )
    rank = F.rank().over(Window.partitionBy("Year", "Month").orderBy(F.desc("Total_Sales")))
    return (
        monthly.withColumn("Rank", rank.cast("int"))
        .where(F.col("Rank") <= n)
        .select("Year", "Month", "Product", "Total_Sales", "Rank")
    )


def units_by_product_month(fact: DataFrame) -> DataFrame:
    """Units sold per product and month."""
    return (
        dated(fact)
        .groupBy("Year", "Month", "Product")
        .agg(F.sum("Quantity_Sold").cast("bigint").alias("Units_Sold"))
    )


def refill_by_month(
    fact: DataFrame, stock: DataFrame, n: int = 5, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Each month's best-selling stocked products by units, flagged for refill.

    ``Cumulative_Units`` counts the product's units up to and including the
    month over every month, not only ranked ones; ``Needs_Refill`` is true once
    that reaches ``threshold`` of the stock level.
    """
    units = units_by_product_month(fact).join(stock, "Product", "inner")
    to_date = Window.partitionBy("Product").orderBy("Year", "Month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = units.withColumns(
        {
            "Cumulative_Units": F.sum("Units_Sold").over(to_date).cast("bigint"),
            "Rank": F.rank()
            .over(Window.partitionBy("Year", "Month").orderBy(F.desc("Units_Sold")))
            .cast("int"),
        }
    )
    return ranked.where(F.col("Rank") <= n).select(
        "Year",
        "Month",
        "Product",
        "Units_Sold",
        "Rank",
        "Cumulative_Units",
        reaches_threshold("Cumulative_Units", "Stock_Quantity", threshold).alias("Needs_Refill"),
    )
