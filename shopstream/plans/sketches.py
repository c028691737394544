"""Distinct-value estimates of a growing set of export files: each file is read once, its sketches are kept and merged."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from shopstream.schemas import POS_EXPORTS
from shopstream.session import run_folder, use_wall_clock
from shopstream.sinks.parts import read_parts, write_part
from shopstream.sinks.serving import ParquetStore
from shopstream.sources.tables import read_pos_exports

SKETCHES = StructType([StructField("file", StringType()), StructField("Column", StringType()), StructField("Sketch", BinaryType())])
#: Two to this power registers per sketch: a typical error below one percent.
REGISTERS = 14


def sketch_new_exports(exports: DataFrame, store: ParquetStore) -> None:
    """Keep one HyperLogLog sketch for each column of each export file that has none yet; only new files reach the scan."""
    table, spark = store.path("export_sketches"), exports.sparkSession
    done = [row["file"] for row in read_parts(spark, table, SKETCHES).select("file").distinct().collect()]
    new = exports.where(~F.col("export_file").isin(done)) if done else exports
    names = POS_EXPORTS.fieldNames()
    columns = F.explode(F.array(*[F.struct(F.lit(c).alias("Column"), F.col(c).alias("Value")) for c in names]))
    stacked = new.select(F.col("export_file").alias("file"), columns.alias("x")).select("file", "x.*")
    sketches = stacked.groupBy("file", "Column").agg(F.hll_sketch_agg("Value", REGISTERS).alias("Sketch"))
    write_part(sketches.coalesce(1), table, uuid.uuid4().hex)


def distinct_values(spark: SparkSession, store: ParquetStore) -> DataFrame:
    """``Column, Approx_Distinct`` over all files sketched so far."""
    merged = read_parts(spark, store.path("export_sketches"), SKETCHES).groupBy("Column").agg(F.hll_union_agg("Sketch").alias("Sketch"))
    return merged.select("Column", F.hll_sketch_estimate("Sketch").alias("Approx_Distinct"))


def approx_raw_distinct(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Estimated distinct values of every export column. With a ``root`` from an earlier run, only files new since then are read."""
    use_wall_clock(spark)
    store = ParquetStore(root or run_folder(spark, "approx_raw_distinct"))
    sketch_new_exports(read_pos_exports(spark, tables), store)
    return distinct_values(spark, store)
