"""Profiling and data-quality checks, each returned as a small DataFrame.

These are the checks a data team runs before and after cleaning: how many rows
each step removes, nulls and types per column, repeated lines, stray header
cells, value distributions and summary statistics. Every check is one or two
distributed aggregations; only a handful of scalars (a minimum and maximum for
histogram edges) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators import quantiles
from shopstream.operators.cleaning import export_lines, is_blank, is_header
from shopstream.schemas import EXPORT_COLUMNS, EXPORT_HEADERS

QUARTILES = (0.25, 0.5, 0.75)

#: Values that the sketch of a column keeps count of, and how many of them, the most frequent, are counted exactly.
TRACKED_VALUES, LISTED_VALUES = 10_000, 100

DESCRIBE_SCHEMA = (
    "Column string, Count bigint, Mean double, Std double, Min double, "
    "P25 double, P50 double, P75 double, Max double"
)


def _unpivot(row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    return row.unpivot([], list(names), name_col, value_col)


def cleaning_funnel(exports: DataFrame) -> DataFrame:
    """Rows as read and after dropping blank rows, repeated rows and header rows.

    One aggregation groups identical lines; a second sums the groups under each
    stage's rule, so the raw exports are shuffled once.
    """
    groups = export_lines(exports).groupBy(*EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    keep = ~is_blank()
    zero = F.lit(0).cast("bigint")
    counts = groups.agg(
        F.coalesce(F.sum("n"), zero).cast("bigint").alias("read"),
        F.coalesce(F.sum(F.when(keep, F.col("n"))), zero).cast("bigint").alias("without_blank"),
        F.count_if(keep).cast("bigint").alias("without_duplicates"),
        F.count_if(keep & ~is_header()).cast("bigint").alias("without_headers"),
    )
    return _unpivot(
        counts, ["read", "without_blank", "without_duplicates", "without_headers"], "Stage", "Row_Count"
    )


def column_info(df: DataFrame) -> DataFrame:
    """Type name and non-null count of every column."""
    names = df.columns
    counts = df.agg(*[F.count(F.col(c)).cast("bigint").alias(c) for c in names])
    types = F.create_map(*[x for c, t in df.dtypes for x in (F.lit(c), F.lit(t))])
    return _unpivot(counts, names, "Column", "Non_Null_Count").select(
        "Column", types[F.col("Column")].alias("Type"), "Non_Null_Count"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Number of nulls in every column; empty strings are values."""
    names = df.columns
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in names])
    return _unpivot(counts, names, "Column", "Null_Count")


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(Column, Value, Row_Count)`` for every non-null value of every column.

    Values are compared as exact text. The partial aggregation before the
    shuffle collapses frequent values, so a dominant product or date costs one
    row per partition.
    """
    return _filled(df, list(columns or df.columns)).groupBy("Column", "Value").agg(F.count(F.lit(1)).cast("bigint").alias("Row_Count"))


def _filled(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``(Column, Value)`` for every cell that is not null, as text."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in names])
    return _unpivot(as_text, names, "Column", "Value").where(F.col("Value").isNotNull())


def frequent_value_counts(df: DataFrame, k: int) -> DataFrame:
    """``(Column, Value, Row_Count)`` for some values of every column, among them the ``k`` most frequent and all that tie with these.

    A frequency sketch names candidates in each column, and a second pass counts these exactly, so that only they
    are shuffled. The sketch also limits how often any other value can occur. Where that is not below the
    ``k``-th candidate's count, as in a column of nearly unique values, all values of the column are counted.
    """
    listed = max(LISTED_VALUES, 2 * k)
    tracked = max(TRACKED_VALUES, listed)
    cells = _filled(df, df.columns)
    sketch = F.expr(f"approx_top_k(Value, {listed}, {tracked})")
    sketches = cells.groupBy("Column").agg(F.count(F.lit(1)).alias("n"), sketch.alias("top")).collect()
    if not sketches:
        return value_counts(df)
    names = [(row["Column"], value["item"]) for row in sketches for value in row["top"]]
    candidates = df.sparkSession.createDataFrame(names, "Column string, Value string")
    counts = cells.join(F.broadcast(candidates), ["Column", "Value"]).groupBy("Column", "Value").agg(F.count(F.lit(1)).alias("Row_Count")).collect()
    decided = []
    for row in sketches:
        found = sorted((c["Row_Count"] for c in counts if c["Column"] == row["Column"]), reverse=True)
        # Values outside the sketch, or dropped from its answer as uncertain, occur in fewer than 8 of ``tracked`` rows.
        others = max(8 * row["n"] / tracked, row["top"][-1]["count"] if len(row["top"]) == listed else 0)
        if len(found) >= k and found[k - 1] > others:
            decided.append(row["Column"])
    exact = df.sparkSession.createDataFrame([c for c in counts if c["Column"] in decided], "Column string, Value string, Row_Count bigint")
    open_columns = [c for c in df.columns if c not in decided]
    return exact.unionByName(value_counts(df, open_columns)) if open_columns else exact


def describe_text(df: DataFrame) -> DataFrame:
    """Per column: filled count, distinct values, most frequent value and its count.

    A tie for the most frequent value goes to the smallest value in code-point
    order. ``Top`` and ``Freq`` are null for a column without values. All four
    figures come from the one value-count aggregation; the list of column
    names (schema metadata) keeps columns that hold no value at all.
    """
    stats = value_counts(df).groupBy("Column").agg(
        F.sum("Row_Count").cast("bigint").alias("Count"),
        F.count(F.lit(1)).cast("bigint").alias("Unique"),
        F.min_by("Value", F.struct(-F.col("Row_Count"), F.col("Value"))).alias("Top"),
        F.max("Row_Count").cast("bigint").alias("Freq"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "Column string")
    zero = F.lit(0).cast("bigint")
    return names.join(stats, "Column", "left").select(
        "Column",
        F.coalesce("Count", zero).alias("Count"),
        F.coalesce("Unique", zero).alias("Unique"),
        "Top",
        "Freq",
    )


def top_values(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of every column, ties by value.

    The ``row_number() <= k`` filter is planned as a group limit applied in
    each partition before the final ranking, so no column's values gather in
    one task.
    """
    order = Window.partitionBy("Column").orderBy(F.desc("Row_Count"), F.asc("Value"))
    return (
        frequent_value_counts(df, k)
        .withColumn("Rank", F.row_number().over(order).cast("int"))
        .where(F.col("Rank") <= k)
        .select("Column", "Value", "Row_Count", "Rank")
    )


def profile_columns(df: DataFrame, approximate: bool = False) -> DataFrame:
    """Per column: share of nulls, distinct values, smallest and largest value.

    With ``approximate`` the distinct count is a HyperLogLog++ estimate and
    the values are never grouped, which avoids shuffling every distinct value.
    """
    names = df.columns
    totals = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in names],
    )
    nulls = totals.unpivot(["_rows"], names, "Column", "_nulls")
    if approximate:
        as_text = df.select(*[F.col(c).cast("string").alias(c) for c in names])
        stats = _unpivot(as_text, names, "Column", "Value").groupBy("Column").agg(
            F.approx_count_distinct("Value").cast("bigint").alias("Distinct_Count"),
            F.min("Value").alias("Min"),
            F.max("Value").alias("Max"),
        )
    else:
        stats = value_counts(df).groupBy("Column").agg(
            F.count(F.lit(1)).cast("bigint").alias("Distinct_Count"),
            F.min("Value").alias("Min"),
            F.max("Value").alias("Max"),
        )
    return nulls.join(stats, "Column", "left").select(
        "Column",
        F.try_divide(F.col("_nulls").cast("double"), F.col("_rows").cast("double")).alias("Null_Share"),
        F.coalesce("Distinct_Count", F.lit(0).cast("bigint")).alias("Distinct_Count"),
        "Min",
        "Max",
    )


def _stats_rows(row: DataFrame, structs: list[Column]) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per column.

    Quartiles interpolate linearly at position ``p * (count - 1)``. One
    aggregate computes the moments of all columns, ``exact_quantiles`` their quartiles.
    The result is one row per column, built into a small DataFrame.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).cast("bigint").alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    stats = df.agg(*aggs).first()
    quartiles = quantiles.exact_quantiles(df, {c: stats[f"{c}__n"] for c in columns}, QUARTILES)
    rows = [
        (c, stats[f"{c}__n"], stats[f"{c}__mean"], stats[f"{c}__std"] if stats[f"{c}__n"] >= 2 else None,
         stats[f"{c}__min"], *quartiles[c], stats[f"{c}__max"])
        for c in columns
    ]
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Quartile estimates per column from a mergeable sketch; rank error about ``1/accuracy``."""
    row = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(c)
            for c in columns
        ]
    )
    structs = [
        F.struct(
            F.lit(c).alias("Column"),
            F.col(c)[0].alias("P25"),
            F.col(c)[1].alias("P50"),
            F.col(c)[2].alias("P75"),
        )
        for c in columns
    ]
    return _stats_rows(row, structs)


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair, names in alphabetical order.

    Each pair uses the rows where both values are present; the result is null
    when either side is constant there or fewer than two rows exist.
    """
    names = sorted(columns)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        corr = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
        aggs.append(F.when(F.count(xa) >= 2, corr).alias(f"{a}__{b}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(a).alias("Column_A"), F.lit(b).alias("Column_B"), F.col(f"{a}__{b}").alias("Corr"))
        for a, b in pairs
    ]
    return _stats_rows(row, structs)


def _line_groups(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Two rows: first copies (``false``) and repeats (``true``) of identical rows."""
    cols = list(columns or df.columns)
    groups = _line_groups(df, cols)
    zero = F.lit(0).cast("bigint")
    totals = groups.agg(
        F.count(F.lit(1)).cast("bigint").alias("first"),
        F.coalesce(F.sum(F.col("_copies") - 1), zero).cast("bigint").alias("repeat"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit(False).alias("Is_Duplicate"), F.col("first").alias("Row_Count")),
                F.struct(F.lit(True).alias("Is_Duplicate"), F.col("repeat").alias("Row_Count")),
            )
        )
    )


REPEAT_CHUNK = 100_000


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Every copy after the first: a group of n identical rows yields n - 1 rows.

    The repeats of one group are produced in chunks of at most ``chunk`` rows,
    and the chunks are spread over all partitions before they are expanded,
    so a line repeated a billion times does not fall on one task.
    """
    cols = list(columns or df.columns)
    groups = _line_groups(df, cols).where(F.col("_copies") > 1)
    repeats = F.col("_copies") - 1
    chunks = groups.select(
        *cols,
        repeats.alias("_repeats"),
        F.explode(F.sequence(F.lit(0), F.floor((repeats - 1) / chunk).cast("bigint"))).alias("_chunk"),
    )
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_repeats") - F.col("_chunk") * chunk)
    spread = chunks.hint("rebalance")
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), size)).alias("_copy")).drop("_copy")


def header_token_patterns(lines: DataFrame, tokens: Sequence[str] = EXPORT_HEADERS) -> DataFrame:
    """Rows per pattern of cells that hold a header name; a null cell is not one."""
    names = lines.columns
    flags = [F.coalesce(F.col(c).isin(list(tokens)), F.lit(False)).alias(c) for c in names]
    return (
        lines.select(*flags)
        .groupBy(*names)
        .agg(F.count(F.lit(1)).cast("bigint").alias("Row_Count"))
    )


def histogram_edges(df: DataFrame, units: Column) -> tuple[int | None, int | None]:
    """Smallest and largest value of an integer-valued column (two scalars)."""
    row = df.agg(F.min(units).alias("lo"), F.max(units).alias("hi")).first()
    return row["lo"], row["hi"]


def equal_width_histogram(df: DataFrame, units: Column, bins: int, scale: int = 1) -> DataFrame:
    """Equal-width bins over an integer-valued column.

    ``units`` holds exact integers (cents for prices, so ``scale`` is 100).
    A value x falls in ``floor(bins * (x - lo) / (hi - lo)) + 1`` computed in
    integers; the maximum falls in the last bin, and a constant column in bin 1.
    ``Low`` and ``High`` are the bin edges in the column's own unit.
    """
    lo, hi = histogram_edges(df, units)
    if lo is None:
        return df.sparkSession.createDataFrame([], "Bin int, Low double, High double, Row_Count bigint")
    width = hi - lo
    x = units.cast("bigint")
    if width == 0:
        bin_no = F.lit(1)
    else:
        raw = F.expr(f"({bins} * (x - {lo})) div {width}") + 1
        bin_no = F.least(raw, F.lit(bins))
    counted = (
        df.select(x.alias("x"))
        .where(F.col("x").isNotNull())
        .select(bin_no.cast("int").alias("Bin"))
        .groupBy("Bin")
        .agg(F.count(F.lit(1)).cast("bigint").alias("Row_Count"))
    )
    low = (F.lit(float(lo)) + (F.col("Bin") - 1) * F.lit(width / bins)) / scale
    high = (F.lit(float(lo)) + F.col("Bin") * F.lit(width / bins)) / scale
    return counted.select("Bin", low.alias("Low"), high.alias("High"), "Row_Count")
