"""Upkeep of the serving sales table: merging small files, and repair from the archive after an outage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream import schemas
from shopstream.operators.sales import to_fact
from shopstream.session import materialize
from shopstream.sinks.parts import current_parts, read_parts, replace_parts
from shopstream.sinks.serving import FACT_PARTITIONS, ParquetStore, compact_sales, daily_totals, read_sales_table, read_sales_totals

_MONEY = "decimal(18,2)"


def sales_files_by_month(spark: SparkSession, store: ParquetStore) -> DataFrame:
    """Rows, revenue and data files of the sales table per month."""
    sales = read_parts(spark, store.path("sales"), schemas.FACT).select("*", F.col("_metadata.file_path").alias("file"))
    return sales.groupBy("Year", "Month").agg(
        F.count("*").alias("Row_Count"), F.sum("Sales").cast(_MONEY).alias("Total_Sales"), F.count_distinct("file").alias("Files")
    )


def compact_and_report(spark: SparkSession, store: ParquetStore) -> DataFrame:
    """Merge the sales table's small files; each month's rows, revenue and number of files before and after."""
    before = materialize(sales_files_by_month(spark, store)).select("Year", "Month", F.col("Files").alias("Files_Before"))
    compact_sales(spark, store)
    return sales_files_by_month(spark, store).withColumnRenamed("Files", "Files_After").join(before, ["Year", "Month"]).select(
        "Year", "Month", "Row_Count", "Total_Sales", "Files_Before", "Files_After"
    )


def repair_from_archive(spark: SparkSession, store: ParquetStore, archive: DataFrame) -> DataFrame:
    """Make the sales table hold each sale exactly as often as ``archive`` does, which must have all of the table's sales.

    Sale lines have no key, so equal lines are counted on both sides. Only parts that hold surplus lines are written again. They
    change over in one step together with the missing lines, so a failed run leaves the table as it was, and a second run finds nothing to
    do. Returns one row per day of the archive: ``Date, Rows_Before, Rows_After, Rows_Added, Rows_Removed, Total_Sales``.
    """
    table, line = store.path("sales"), schemas.FACT.fieldNames()
    count = lambda rows, here, there: rows.select(*line, F.lit(1).alias(here), F.lit(0).alias(there))
    stored = read_parts(spark, table, schemas.FACT)
    both = count(to_fact(archive), "wanted", "present").unionByName(count(stored, "present", "wanted"))
    counts = materialize(both.groupBy(*line).agg(F.sum("wanted").alias("wanted"), F.sum("present").alias("present")))
    more, less = F.greatest(F.col("wanted") - F.col("present"), F.lit(0)), F.greatest(F.col("present") - F.col("wanted"), F.lit(0))
    copies = lambda times: counts.where(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), times))).select(*line)
    if not counts.where("wanted <> present").isEmpty():
        # Equal lines join on a hash first, as null never equals null.
        surplus = counts.where(less > 0).select(F.xxhash64(*line).alias("_line")).distinct()
        held = stored.withColumn("_line", F.xxhash64(*line)).join(surplus, "_line", "left_semi").select("part").distinct()
        folders = [row["part"] for row in held.collect()]
        names = {folder: name for name, folder in current_parts(spark, table).items()}
        kept = read_parts(spark, table, schemas.FACT, folders).select(*line).exceptAll(copies(less))
        replace_parts(kept.unionByName(copies(more)).hint("rebalance", *FACT_PARTITIONS), table, [names[f] for f in folders], FACT_PARTITIONS)
    repaired, totals = read_sales_table(spark, store), store.path("sales_totals")
    summed = lambda rows: rows.groupBy("Date", "Product").agg(F.sum("Sales"), F.sum("Quantity_Sold"))
    if not summed(repaired).exceptAll(summed(read_sales_totals(spark, store))).isEmpty() or not summed(read_sales_totals(spark, store)).exceptAll(summed(repaired)).isEmpty():
        replace_parts(daily_totals(repaired), totals, list(current_parts(spark, totals)))
    after = repaired.groupBy("Date").agg(F.count("*").alias("Rows_After"), F.sum("Sales").cast(_MONEY).alias("Total_Sales"))
    changes = counts.groupBy("Date").agg(
        F.sum("present").alias("Rows_Before"), F.sum(more).alias("Rows_Added"), F.sum(less).alias("Rows_Removed"), F.sum("wanted").alias("wanted")
    )
    return changes.where("wanted > 0").join(after, "Date").select("Date", "Rows_Before", "Rows_After", "Rows_Added", "Rows_Removed", "Total_Sales")
