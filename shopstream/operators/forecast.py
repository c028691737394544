"""Next month's demand per product, for refilling ahead of time.

The forecast is a least-squares line through each product's units over the
``window`` months before, with months without sales counted as zero, evaluated
at the month to forecast. The sums the line needs are
aggregated per product in one pass; the zero months only change the constant
sums over the month index, so no product-by-month grid is ever built.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.reports import refill_by_month, units_by_product_month
from shopstream.operators.stock import DEFAULT_THRESHOLD

DEFAULT_WINDOW = 6


def month_index(year: F.Column, month: F.Column) -> F.Column:
    return year * 12 + (month - 1)


def replayed_forecasts(fact: DataFrame, first: int, last: int, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Each month from ``first`` to ``last`` (as ``month_index``) as it was forecast, beside what then sold.

    One row per month and product sold in any earlier month: ``Product, Year, Month, Forecast_Units``, made from earlier
    months only; ``Actual_Units`` and ``Last_Month_Units``, 0 if none; ``Recent_Units``, of the window; and
    ``Cumulative_Units``, of all earlier months. Sales are summed per product and month before they meet the
    months they count for.
    """
    monthly = units_by_product_month(fact).withColumn("_m", month_index(F.col("Year"), F.col("Month"))).where(F.col("_m") <= last)
    months = F.sequence(F.greatest(F.lit(first), F.col("_m")), F.lit(last))
    ago = F.col("_target") - F.col("_m")
    x, y = (window - ago).cast("double"), F.col("Units_Sold").cast("double")
    units = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("Units_Sold"))), F.lit(0)).cast("bigint")
    recent = ago.between(1, window)
    w = float(window)
    sum_x = w * (w - 1) / 2
    spread = w * (w - 1) * w * (2 * w - 1) / 6 - sum_x * sum_x
    slope = (F.lit(w) * F.col("_sxy") - F.lit(sum_x) * F.col("Recent_Units")) / F.lit(spread) if spread else F.lit(0.0)
    intercept = (F.col("Recent_Units") - slope * F.lit(sum_x)) / F.lit(w)
    return (
        monthly.withColumn("_target", F.explode(months))
        .groupBy("Product", "_target")
        .agg(
            units(ago == 0).alias("Actual_Units"),
            units(ago == 1).alias("Last_Month_Units"),
            units(recent).alias("Recent_Units"),
            units(ago > 0).alias("Cumulative_Units"),
            F.coalesce(F.sum(F.when(recent, x * y)), F.lit(0.0)).alias("_sxy"),
            F.max(ago).alias("_since"),
        )
        .where("_since > 0")
        .select(
            "Product",
            F.expr("int(_target div 12)").alias("Year"),
            (F.col("_target") % 12 + 1).cast("int").alias("Month"),
            F.greatest(intercept + slope * F.lit(w), F.lit(0.0)).alias("Forecast_Units"),
            "Actual_Units",
            "Last_Month_Units",
            "Recent_Units",
            "Cumulative_Units",
        )
    )


def forecast_units(fact: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """``Product, Year, Month, Forecast_Units, Recent_Units`` for the month after the data ends.

    Only products with a sale within the window get a forecast.
    """
    last = fact.agg(F.max(month_index(F.col("Year"), F.col("Month")))).first()[0]
    target = 0 if last is None else last + 1
    return (
        replayed_forecasts(fact, target, target, window)
        .where("Recent_Units > 0")
        .select("Product", "Year", "Month", "Forecast_Units", "Recent_Units")
    )


def refill_with_next_month(
    fact: DataFrame, stock: DataFrame, year: int, month: int, n: int = 5, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """``refill_by_month`` up to the month before the given one, and every stocked product's forecast for that month.

    ``fact`` must end before the month. A product is flagged for it when all units sold so far and the forecast
    reach ``threshold`` of its level.
    """
    past = refill_by_month(fact, stock, n, threshold).withColumn("Forecast_Units", F.lit(None).cast("double"))
    target = year * 12 + month - 1
    left = F.lit(Decimal(str(threshold))) * F.col("Stock_Quantity").cast("decimal(20,0)") - F.col("Cumulative_Units").cast("decimal(20,0)")
    ahead = replayed_forecasts(fact, target, target).join(stock, "Product").select(
        "Year", "Month", "Product", "Cumulative_Units", "Forecast_Units", (F.col("Forecast_Units") >= left.cast("double")).alias("Needs_Refill")
    )
    return past.unionByName(ahead, allowMissingColumns=True).select(
        "Year", "Month", "Product", "Units_Sold", "Rank", "Cumulative_Units", "Forecast_Units", "Needs_Refill"
    )


def refill_ahead(
    forecast: DataFrame, position: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Join forecasts with stock positions and flag products to refill before next month.

    ``Refill_Ahead`` is true when units sold so far plus the forecast reach
    ``threshold`` of the level; null for an unstocked product.
    """
    joined = forecast.join(position, "Product", "left")
    projected = F.col("Total_Quantity_Sold").cast("double") + F.col("Forecast_Units")
    return joined.select(
        "Product",
        "Year",
        "Month",
        "Forecast_Units",
        "Recent_Units",
        "Stock_Quantity",
        "Total_Quantity_Sold",
        F.when(
            F.col("Stock_Quantity").isNotNull(),
            projected >= F.lit(threshold) * F.col("Stock_Quantity").cast("double"),
        ).alias("Refill_Ahead"),
    )


DEFAULT_COVER_DAYS = 28


def stock_cover(fact: DataFrame, stock: DataFrame, days: int = DEFAULT_COVER_DAYS) -> DataFrame:
    """Days of stock left per stocked product at its recent selling rate.

    The rate is the product's units over the last ``days`` calendar days of
    the data (ending on the last day with any sale, days without sales
    counting as zero) divided by ``days``. ``Cover_Days`` is what remains
    divided by that rate: negative once oversold, null when the product did
    not sell in the period. Stocked products that never sold appear with 0
    units.
    """
    last_day = fact.agg(F.max("Date")).first()[0]
    if last_day is None:
        in_period = F.lit(False)
    else:
        first_day = F.date_sub(F.lit(last_day), days - 1)
        in_period = (F.col("Date") >= first_day) & (F.col("Date") <= F.lit(last_day))
    units = fact.where(F.col("Product").isNotNull()).groupBy("Product").agg(
        F.sum("Quantity_Sold").cast("bigint").alias("Total_Quantity_Sold"),
        (F.coalesce(F.sum(F.when(in_period, F.col("Quantity_Sold"))), F.lit(0)) / F.lit(float(days))).alias(
            "Daily_Rate"
        ),
    )
    joined = stock.join(units, "Product", "left")
    sold = F.coalesce(F.col("Total_Quantity_Sold"), F.lit(0).cast("bigint"))
    rate = F.coalesce(F.col("Daily_Rate"), F.lit(0.0))
    remaining = (F.col("Stock_Quantity") - sold).cast("bigint")
    return joined.select(
        "Product",
        "Stock_Quantity",
        sold.alias("Total_Quantity_Sold"),
        remaining.alias("Remaining_Quantity"),
        rate.alias("Daily_Rate"),
        F.when(rate > 0, remaining.cast("double") / rate).alias("Cover_Days"),
    )
