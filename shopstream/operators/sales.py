"""Sale lines and the dated fact rows built from them.

``Sales`` rows carry ``Sale_ID, Product, Quantity_Sold, Each_Price, Sale_Date,
Sales``. ``Fact`` rows, the serving sales table, replace ``Sale_Date`` with
``Date, Day, Month, Year``. A sale line has no key: identical lines are
separate sales and are never deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.dates import add_date_parts, as_sale_time
from shopstream.functions.money import to_money, to_price
from shopstream.schemas import FACT, SALE_FIELDS


def sales_from_history(history: DataFrame) -> DataFrame:
    """The stored sales history in the ``Sales`` schema, money at cents."""
    return history.select(
        F.col("sale_id").alias("Sale_ID"),
        F.col("product").alias("Product"),
        F.col("quantity_sold").alias("Quantity_Sold"),
        to_price(F.col("each_price")).alias("Each_Price"),
        as_sale_time(F.col("sale_date")).alias("Sale_Date"),
        to_money(F.col("sales")).alias("Sales"),
    )


def complete_lines(sales: DataFrame) -> DataFrame:
    """Sale lines with no null field."""
    return sales.dropna(how="any", subset=list(SALE_FIELDS))


def incomplete_lines(sales: DataFrame) -> DataFrame:
    """Sale lines with at least one null field, kept aside as rejects."""
    any_null = F.lit(False)
    for c in SALE_FIELDS:
        any_null = any_null | F.col(c).isNull()
    return sales.where(any_null)


def dated_lines(sales: DataFrame) -> DataFrame:
    """Sale lines whose sale time is known."""
    return sales.where(F.col("Sale_Date").isNotNull())


def to_fact(sales: DataFrame) -> DataFrame:
    """Sale lines as serving-table rows: calendar parts in, sale time out."""
    return add_date_parts(sales).select(*FACT.fieldNames())
