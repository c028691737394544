"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs(sales: DataFrame) -> DataFrame:
    """Pairs of different products that share a sale, and how much more often than by chance.

    A product counts once per sale. ``Lift`` is ``Sales_Together`` times all sales, divided by the sales that hold
    each of the two: 1 means no connection. Lines without a sale number or product belong to no pair.
    A sale's own products are paired inside its row, so the work follows the size of the baskets.
    """
    lines = sales.where("Sale_ID is not null and Product is not null")
    baskets = lines.groupBy("Sale_ID").agg(F.array_sort(F.collect_set("Product")).alias("products"))
    holding = lines.select("Sale_ID", "Product").distinct().groupBy("Product").agg(F.count("*").alias("n"))
    total = sales.where("Sale_ID is not null").agg(F.count_distinct("Sale_ID").alias("all_sales"))
    first = baskets.where(F.size("products") > 1).select("products", F.posexplode("products").alias("at", "Product_A"))
    together = (
        first.select("Product_A", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("Product_B"))
        .groupBy("Product_A", "Product_B")
        .agg(F.count("*").alias("Sales_Together"))
    )
    counted = (
        together.join(holding.select(F.col("Product").alias("Product_A"), F.col("n").alias("a")), "Product_A")
        .join(holding.select(F.col("Product").alias("Product_B"), F.col("n").alias("b")), "Product_B")
        .join(total)
    )
    lift = F.col("Sales_Together") * F.col("all_sales").cast("double") / (F.col("a").cast("double") * F.col("b"))
    return counted.select("Product_A", "Product_B", "Sales_Together", lift.alias("Lift"))
