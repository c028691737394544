"""Stock levels and positions: units sold against each stocked product's level.

Products match as exact strings: case, spaces and Unicode form all count.
Units are summed per product *before* the join with the stock table, so the
shuffle carries one partial sum per product and partition whatever the skew of
best sellers, and the join sees one row per product on each side.
"""

from __future__ import annotations

import unicodedata
from datetime import date
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_THRESHOLD = 0.9


def stock_table(levels: DataFrame, product: str = "product", level: str = "stock_quantity") -> DataFrame:
    """One level per product: repeats count once, null levels are ignored, the largest wins.

    A product whose only levels are null is unstocked and left out.
    """
    return (
        levels.groupBy(F.col(product).alias("Product"))
        .agg(F.max(F.col(level)).cast("bigint").alias("Stock_Quantity"))
        .where(F.col("Product").isNotNull() & F.col("Stock_Quantity").isNotNull())
    )


def units_by_product(sales: DataFrame) -> DataFrame:
    """Units sold per product."""
    return (
        sales.where(F.col("Product").isNotNull())
        .groupBy("Product")
        .agg(F.sum("Quantity_Sold").cast("bigint").alias("Total_Quantity_Sold"))
    )


def max_units_sold(sales: DataFrame) -> DataFrame:
    """The largest per-product total; null when nothing sold."""
    return units_by_product(sales).agg(
        F.max("Total_Quantity_Sold").cast("bigint").alias("Max_Total_Quantity_Sold")
    )


def round_up_level(units: int | None, round_to: int = 1000) -> int | None:
    """``units`` rounded up to a multiple of ``round_to``; a multiple stays as it is."""
    if units is None:
        return None
    return -(-units // round_to) * round_to


def derive_stock(sales: DataFrame, level: int | None = None, round_to: int = 1000) -> DataFrame:
    """An opening stock table: every product that sold gets the same level.

    Without a given ``level`` it is the best seller's total rounded up to a
    multiple of ``round_to``, so every product starts just above the most any
    product has sold. The level is one number computed by an aggregate job.
    """
    units = units_by_product(sales)
    if level is None:
        level = round_up_level(units.agg(F.max("Total_Quantity_Sold")).first()[0], round_to)
    return units.select("Product", F.lit(level).cast("bigint").alias("Stock_Quantity"))


def positions_from_units(units: DataFrame, stock: DataFrame, include_unsold: bool = False) -> DataFrame:
    """Join per-product unit totals with the stock table.

    By default only stocked products with a sale appear; ``include_unsold``
    adds stocked products that never sold, with 0 units.
    """
    if include_unsold:
        joined = stock.join(units, "Product", "left").withColumn(
            "Total_Quantity_Sold", F.coalesce(F.col("Total_Quantity_Sold"), F.lit(0).cast("bigint"))
        )
    else:
        joined = units.join(stock, "Product", "inner")
    return joined.select("Product", "Stock_Quantity", "Total_Quantity_Sold")


def stock_position(sales: DataFrame, stock: DataFrame, include_unsold: bool = False) -> DataFrame:
    """Units sold per stocked product, with its level."""
    return positions_from_units(units_by_product(sales), stock, include_unsold)


def add_units(units: DataFrame, more_units: DataFrame) -> DataFrame:
    """Add two sets of per-product unit totals; a product on either side keeps one row.

    Used to merge backfilled totals with the live stream's.
    """
    other = more_units.select("Product", F.col("Total_Quantity_Sold").alias("_more"))
    return units.join(other, "Product", "full").select(
        "Product",
        (F.coalesce("Total_Quantity_Sold", F.lit(0)) + F.coalesce("_more", F.lit(0)))
        .cast("bigint")
        .alias("Total_Quantity_Sold"),
    )


def stock_remaining(position: DataFrame) -> DataFrame:
    """Positions with what remains (negative when oversold) and the share sold."""
    return position.select(
        "Product",
        "Stock_Quantity",
        "Total_Quantity_Sold",
        (F.col("Stock_Quantity") - F.col("Total_Quantity_Sold")).cast("bigint").alias("Remaining_Quantity"),
        F.try_divide(
            F.col("Total_Quantity_Sold").cast("double"), F.col("Stock_Quantity").cast("double")
        ).alias("Sold_Ratio"),
    )


def reaches_threshold(units: str, level: str, threshold: float) -> Column:
    """``units >= threshold * level``, compared exactly in decimals."""
    t = F.lit(Decimal(str(threshold)))
    return F.col(units).cast("decimal(20,0)") >= t * F.col(level).cast("decimal(20,0)")


def low_stock(position: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Stocked products whose units sold reach ``threshold`` of their level."""
    return stock_remaining(position).where(
        reaches_threshold("Total_Quantity_Sold", "Stock_Quantity", threshold)
    )


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """A product name without outer spaces, letter case and the difference between composed and decomposed accents."""
    split = lambda text: unicodedata.normalize("NFD", text)
    return names.map(lambda name: split(split(name.strip()).casefold()), na_action="ignore")


def unstocked_products(units: DataFrame, stock: DataFrame) -> DataFrame:
    """Sold products without a stock level: ``Product, Units_Sold, Likely_Product``.

    The likely product is the stocked one with the same ``plain_name``, the first by code point if there are
    several. Both tables hold one row per product, so names are compared in Python once for each.
    """
    meant = stock.groupBy(plain_name("Product").alias("_plain")).agg(F.min("Product").alias("Likely_Product"))
    missing = units.join(stock, "Product", "left_anti").withColumn("_plain", plain_name("Product"))
    return missing.join(meant, "_plain", "left").select("Product", F.col("Total_Quantity_Sold").alias("Units_Sold"), "Likely_Product")


def on_hand_by_month(fact: DataFrame, stock: DataFrame, movements: DataFrame, first: date, last: date) -> DataFrame:
    """Stock of each product at the end of every month from that of ``first`` to that of ``last``.

    ``movements`` has ``Product, Date, Units_In``. A product appears if it has a level in ``stock``, or from its first movement on. Units in and
    out are summed per product and month first; what lies before the first month counts towards its opening. Returns ``Year, Month, Product,
    Units_In, Units_Sold`` of the month; ``Stock_Quantity``, the level and all units in so far; ``On_Hand``, that less all units sold; and ``Needs_Refill``
    once those reach nine tenths of it.
    """
    month = F.trunc("Date", "month").alias("_month")
    zero = F.lit(0).cast("bigint")
    sold = fact.where("Date is not null").groupBy("Product", month).agg(F.sum("Quantity_Sold").alias("Units_Sold"))
    booked = movements.groupBy("Product", month).agg(F.sum("Units_In").alias("Units_In"), F.count("*").alias("_booked"))
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("_month")
    shown = stock.select("Product").union(movements.select("Product")).distinct().select("Product", months, F.lit(True).alias("_shown"))
    every = shown.unionByName(sold, allowMissingColumns=True).unionByName(booked, allowMissingColumns=True)
    every = every.groupBy("Product", "_month").agg(
        *(F.coalesce(F.sum(c), zero).alias(c) for c in ("Units_Sold", "Units_In", "_booked")), F.max("_shown").alias("_shown")
    )
    # One row per product and month, however many sales there are.
    so_far = Window.partitionBy("Product").orderBy("_month")
    running = every.withColumns({f"_all_{c}": F.sum(c).over(so_far) for c in ("Units_Sold", "Units_In", "_booked")})
    level = F.coalesce("Stock_Quantity", zero) + F.col("_all_Units_In")
    return (
        running.join(stock, "Product", "left").where("_shown and (Stock_Quantity is not null or _all__booked > 0)")
        .withColumn("Stock_Quantity", level)
        .select(
            F.year("_month").alias("Year"), F.month("_month").alias("Month"), "Product", "Units_In", "Units_Sold", "Stock_Quantity",
            (F.col("Stock_Quantity") - F.col("_all_Units_Sold")).alias("On_Hand"),
            reaches_threshold("_all_Units_Sold", "Stock_Quantity", DEFAULT_THRESHOLD).alias("Needs_Refill"),
        )
    )


def on_hand(fact: DataFrame, stock: DataFrame, movements: DataFrame) -> DataFrame:
    """``Product, On_Hand`` of every product with a level or a movement: level and units in, less units sold; negative when oversold."""
    booked = movements.groupBy("Product").agg(F.sum("Units_In").alias("_in"))
    joined = stock.join(booked, "Product", "full").join(units_by_product(fact), "Product", "left")
    amount = lambda c: F.coalesce(F.col(c), F.lit(0))
    return joined.select("Product", (amount("Stock_Quantity") + amount("_in") - amount("Total_Quantity_Sold")).cast("bigint").alias("On_Hand"))


def orders(on_hand: DataFrame, expected: DataFrame) -> DataFrame:
    """The fewest whole units to order so that what is on hand covers the ``Forecast_Units`` in ``expected``; oversold stock counts as none."""
    wanted = F.coalesce("Forecast_Units", F.lit(0.0))
    short = F.ceil(wanted - F.greatest("On_Hand", F.lit(0)))
    return on_hand.join(expected, "Product", "left").select(
        "Product", "On_Hand", wanted.alias("Forecast_Units"), F.greatest(short, F.lit(0)).cast("bigint").alias("Order_Units")
    )
