"""Quantiles of values too many for one task, and sketches that grow with the files. All values are made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstream.operators import profile, quantiles
from shopstream.plans import sketches
from shopstream.schemas import POS_EXPORTS
from shopstream.sinks.serving import ParquetStore

PROBS = (0.0, 0.25, 0.5, 0.75, 1.0)


@pytest.mark.parametrize("most", [50, 200_000])
def test_quantiles_by_narrowing_brackets(monkeypatch, spark, most):
    monkeypatch.setattr(quantiles, "MOST_VALUES", most)
    draw = np.random.default_rng(9)
    columns = {
        "even": np.arange(5000.0), "skewed": draw.lognormal(size=5000), "few": draw.integers(0, 3, 5000).astype(float), "same": np.full(5000, 7.0),
    }
    df = spark.createDataFrame([tuple(map(float, row)) for row in zip(*columns.values())], ", ".join(f"{c} double" for c in columns))
    df = df.withColumn("gaps", F.when(F.col("even") % 7 == 0, F.col("skewed")))
    columns["gaps"] = columns["skewed"][::7]
    got = quantiles.exact_quantiles(df, {c: len(v) for c, v in columns.items()}, PROBS, accuracy=100)
    for c, values in columns.items():
        assert got[c] == pytest.approx(np.quantile(values, PROBS)), c


def test_sketches_read_each_file_once(spark, tmp_path):
    store = ParquetStore(str(tmp_path))

    def exports(files):
        rows = [(str(i), f"p{i % 50}", None, str(n), "d", "a", f"{n}.csv") for n in range(files) for i in range(n * 500, n * 500 + 1000)]
        return spark.createDataFrame(rows, POS_EXPORTS)

    for files, distinct in ((2, 1500), (3, 2000), (3, 2000)):
        sketches.sketch_new_exports(exports(files), store)
        got = {r["Column"]: r["Approx_Distinct"] for r in sketches.distinct_values(spark, store).collect()}
        assert got["order_id"] == pytest.approx(distinct, rel=0.05)
        assert (got["product"], got["quantity_ordered"], got["price_each"], got["export_file"]) == (50, 0, files, files)
    kept = sketches.read_parts(spark, store.path("export_sketches"), sketches.SKETCHES)
    assert kept.groupBy("file", "Column").count().where("count > 1").isEmpty()


@pytest.mark.parametrize("tracked", [100, 10_000])
def test_top_values_with_and_without_an_answer_from_the_sketch(monkeypatch, spark, tracked):
    monkeypatch.setattr(profile, "TRACKED_VALUES", tracked)
    draw = np.random.default_rng(11)
    n = 6000
    columns = {
        "skewed": [f"p{x}" for x in np.minimum(draw.zipf(1.6, n), 900)],
        "unique": [str(i) for i in range(n)],
        "tied": [str(i % 1500) for i in range(n)],
        "few": [None if i % 3 else "ab"[i % 2] for i in range(n)],
        "empty": [None] * n,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns)).repartition(5)
    got = sorted((r["Column"], r["Rank"], r["Value"], r["Row_Count"]) for r in profile.top_values(df, 5).collect())
    expected = []
    for c, values in columns.items():
        most = sorted(Counter(v for v in values if v is not None).items(), key=lambda x: (-x[1], x[0]))[:5]
        expected += [(c, rank, value, count) for rank, (value, count) in enumerate(most, 1)]
    assert got == sorted(expected)


def test_frequent_values_are_counted_without_shuffling_the_others(spark):
    df = spark.range(50_000).selectExpr("cast(if(id % 2 = 0, id % 14, id) as string) as product")
    assert profile.frequent_value_counts(df, 5).count() <= profile.LISTED_VALUES
    assert profile.top_values(spark.createDataFrame([], "a string"), 5).collect() == []
