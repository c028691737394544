"""Stock jobs: positions, low stock and refill advice from the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import reports
from shopstream.operators import stock as stock_ops
from shopstream.plans.inputs import complete_history, history_fact, stock


def stock_remaining(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers of Product in Stock: units sold, what remains and the share sold."""
    position = stock_ops.stock_position(complete_history(spark, tables), stock(spark, tables))
    return stock_ops.stock_remaining(position)


def low_stock(spark: SparkSession, tables: str, threshold: float = stock_ops.DEFAULT_THRESHOLD) -> DataFrame:
    """Which stocks are low: units sold reach ``threshold`` of the level."""
    position = stock_ops.stock_position(complete_history(spark, tables), stock(spark, tables))
    return stock_ops.low_stock(position, threshold)


def stock_positions_including_unsold(spark: SparkSession, tables: str) -> DataFrame:
    return stock_ops.stock_position(
        complete_history(spark, tables), stock(spark, tables), include_unsold=True
    )


def refill_by_month(
    spark: SparkSession, tables: str, n: int = 5, threshold: float = stock_ops.DEFAULT_THRESHOLD
) -> DataFrame:
    """What to refill in which month, from the history's best sellers by units."""
    return reports.refill_by_month(history_fact(spark, tables), stock(spark, tables), n, threshold)
