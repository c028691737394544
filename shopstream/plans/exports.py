"""Jobs over the raw point-of-sale exports: preparation and profiling.

``prepare_exports`` is the preparation step proper: it cleans the exports,
quarantines invalid lines and writes the prepared sales file that feeds the
batch backfill and the message producer. The other jobs profile the exports
before and after cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import cleaning, profile, reports
from shopstream.operators import stock as stock_ops
from shopstream.operators.sales import to_fact
from shopstream.plans.inputs import stock
from shopstream.session import materialize, run_folder, use_wall_clock
from shopstream.sinks.files import write_rejects_csv, write_sales_csv
from shopstream.sources.files import read_export_rejects_csv, read_raw_sales, read_sales_csv
from shopstream.sources.tables import read_pos_exports

CLEAN_MEASURES = ("Sale_ID", "Quantity_Sold", "Each_Price", "Sales")


def _exports(spark: SparkSession, tables: str) -> DataFrame:
    use_wall_clock(spark)
    return read_pos_exports(spark, tables)


def prepared_lines(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """``(sales, rejects)`` from the exports, not yet written."""
    return cleaning.prepare_sales(_exports(spark, tables))


def write_prepared(spark: SparkSession, tables: str, output: str) -> tuple[str, str]:
    """Write the prepared sales and, beside them, the rejected lines.

    The cleaned lines are materialized once (checkpointed to the shared
    folder) and split into the two outputs, so the exports are deduplicated a
    single time.
    """
    return write_cleaned(_exports(spark, tables), output)


def write_cleaned(exports: DataFrame, output: str) -> tuple[str, str]:
    """Write the prepared sales and the rejects of any export lines; returns both paths."""
    checked = cleaning.with_reject_reason(cleaning.clean_export_lines(exports))
    checked = materialize(checked)
    sales_path, rejects_path = f"{output}/sales", f"{output}/rejects"
    write_sales_csv(cleaning.typed_sales(checked), sales_path)
    write_rejects_csv(cleaning.rejected_lines(checked), rejects_path)
    return sales_path, rejects_path


def prepare_exports(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Clean the exports, write the prepared sales CSV and read it back."""
    folder = output or run_folder(spark, "prepare_exports")
    sales_path, _ = write_prepared(spark, tables, folder)
    return read_sales_csv(spark, sales_path)


def prepare_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepare the sales file from a folder of monthly export CSV files and read it back."""
    use_wall_clock(spark)
    sales_path, _ = write_cleaned(read_raw_sales(spark, folder), output or run_folder(spark, "prepare_folder"))
    return read_sales_csv(spark, sales_path)


def export_rejects(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The quarantined export lines, as written beside the prepared sales."""
    folder = output or run_folder(spark, "export_rejects")
    _, rejects_path = write_prepared(spark, tables, folder)
    return read_export_rejects_csv(spark, rejects_path)


def export_reject_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined export lines counted by reason."""
    _, rejects = prepared_lines(spark, tables)
    return rejects.groupBy("Reason").agg(F.count(F.lit(1)).cast("bigint").alias("Row_Count"))


def clean_describe_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Summary statistics of the cleaned lines; the lines are materialized once for the passes."""
    sales, _ = prepared_lines(spark, tables)
    return profile.describe_numeric(materialize(sales.select(*CLEAN_MEASURES)), CLEAN_MEASURES)


def export_stock_positions(spark: SparkSession, tables: str) -> DataFrame:
    """From raw exports straight to units per stocked product."""
    sales, _ = prepared_lines(spark, tables)
    return stock_ops.stock_position(sales, stock(spark, tables))


def export_monthly_sales(spark: SparkSession, tables: str) -> DataFrame:
    """From raw exports straight to revenue per month of the order date."""
    sales, _ = prepared_lines(spark, tables)
    return reports.sales_by_period(to_fact(sales), "month")


def cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    return profile.cleaning_funnel(_exports(spark, tables))


def raw_column_info(spark: SparkSession, tables: str) -> DataFrame:
    return profile.column_info(_exports(spark, tables))


def raw_null_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profile.null_counts(_exports(spark, tables))


def null_counts_after_blank_drop(spark: SparkSession, tables: str) -> DataFrame:
    return profile.null_counts(cleaning.drop_blank_rows(_exports(spark, tables)))


def raw_describe_text(spark: SparkSession, tables: str) -> DataFrame:
    return profile.describe_text(_exports(spark, tables))


def raw_top_values(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    return profile.top_values(_exports(spark, tables), k)


def raw_profile_columns(spark: SparkSession, tables: str) -> DataFrame:
    return profile.profile_columns(_exports(spark, tables))


def _non_blank_lines(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.drop_blank_rows(cleaning.export_lines(_exports(spark, tables)))


def raw_duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    return profile.duplicate_rows(_non_blank_lines(spark, tables))


def raw_duplicate_counts(spark: SparkSession, tables: str) -> DataFrame:
    return profile.duplicate_counts(_non_blank_lines(spark, tables))


def header_token_patterns(spark: SparkSession, tables: str) -> DataFrame:
    deduplicated = cleaning.drop_duplicate_rows(_non_blank_lines(spark, tables))
    return profile.header_token_patterns(deduplicated)
