"""Readers for the shop's stored tables.

Each table is Parquet under one folder: ``<folder>/<name>.parquet``. Schemas
are declared, never inferred, and only the columns a job uses reach the scan
because Catalyst prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopstream import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_pos_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export lines: six text columns plus the export file name."""
    return _read(spark, folder, "pos_exports", schemas.POS_EXPORTS)


def read_sale_history(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared sales file: one row per product line of a sale."""
    return _read(spark, folder, "sale_history", schemas.SALE_HISTORY)


def read_sale_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The live feed as delivered by the broker, read as a batch."""
    return _read(spark, folder, "sale_messages", schemas.MESSAGES)


def read_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The stock table as stored: product and opening level, possibly dirty."""
    return _read(spark, folder, "stock_levels", schemas.STOCK_LEVELS)


def read_stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Dated movements of goods into stock and back, possibly booked twice."""
    return _read(spark, folder, "stock_movements", schemas.STOCK_MOVEMENTS)
