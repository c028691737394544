"""The serving tables in Spark's catalog, so that loads, streams and dashboards find them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream import schemas

SERVING_TABLES = {"sales": schemas.FACT, "stocks": schemas.POSITION}


def create_serving_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database, with its files under ``folder``, and in it the ``sales`` and ``stocks`` tables, each only if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    for table, schema in SERVING_TABLES.items():
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet")


def fill_by_name(rows: DataFrame, database: str, table: str, replace: bool = False) -> None:
    """Add rows to a table of the catalog, or put them in place of its rows."""
    rows.select(*SERVING_TABLES[table].fieldNames()).write.insertInto(f"`{database}`.`{table}`", overwrite=replace)


def described(spark: SparkSession, database: str) -> DataFrame:
    """Every column of the serving tables as the catalog has it: ``Table_Name, Column_Name, Position, Data_Type, Row_Count``."""
    described, schema = None, StructType.fromDDL("Table_Name string, Column_Name string, Position int, Data_Type string")
    for name in SERVING_TABLES:
        table = spark.table(f"`{database}`.`{name}`")
        columns = [(name, field.name, i, field.dataType.simpleString()) for i, field in enumerate(table.schema, 1)]
        rows = spark.createDataFrame(columns, schema).crossJoin(table.agg(F.count("*").alias("Row_Count")))
        described = rows if described is None else described.unionByName(rows)
    return described
