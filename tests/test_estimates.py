"""Jobs without reference SQL: approximations, the forecast, the preview and plan shape."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from shopstream import schemas
from shopstream.operators.forecast import forecast_units
from shopstream.operators.sales import to_fact
from shopstream.plans import backfill, exports, history, live, stock, sketches
from shopstream.session import use_wall_clock


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_approx_raw_distinct_within_five_percent(spark, tables):
    exact = pd.read_parquet(f"{tables}/pos_exports.parquet")
    got = {r.Column: r.Approx_Distinct for r in sketches.approx_raw_distinct(spark, tables).collect()}
    assert set(got) == set(exact.columns)
    for column in exact.columns:
        n = exact[column].dropna().nunique()
        assert abs(got[column] - n) <= 0.05 * n, column


def test_approx_quartiles_rank_error(spark, tables):
    frame = pd.read_parquet(f"{tables}/sale_history.parquet")
    rows = {r.Column: r for r in history.approx_history_quartiles(spark, tables).collect()}
    for column in ("quantity_sold", "each_price", "sales"):
        values = np.sort(frame[column].dropna().to_numpy())
        n = len(values)
        for p, estimate in ((0.25, rows[column].P25), (0.5, rows[column].P50), (0.75, rows[column].P75)):
            assert estimate in set(values.tolist())
            lo = np.searchsorted(values, estimate, "left") + 1
            hi = np.searchsorted(values, estimate, "right")
            target = math.ceil(p * n)
            distance = 0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))
            assert distance <= 0.01 * n, (column, p)


def test_publish_round_trip(spark, tables):
    frame = pd.read_parquet(f"{tables}/sale_history.parquet")
    values = [json.loads(r.value) for r in backfill.publish_sale_messages(spark, tables).collect()]
    assert len(values) == len(frame)
    assert all(list(v) == list(schemas.SALE_FIELDS) for v in values)

    def row(sale_id, product, quantity, price, date, sales):
        cents = lambda x: None if x is None else Decimal(str(x)).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        return (sale_id, product, quantity, cents(price), date, cents(sales))

    expected = sorted(
        (row(r.sale_id, r.product, r.quantity_sold, r.each_price,
             None if pd.isna(r.sale_date) else r.sale_date.strftime("%Y-%m-%d %H:%M:%S"), r.sales)
         for r in frame.itertuples()),
        key=repr,
    )
    got = sorted(
        (row(v["Sale_ID"], v["Product"], v["Quantity_Sold"], v["Each_Price"], v["Sale_Date"], v["Sales"])
         for v in values),
        key=repr,
    )
    assert got == expected


def test_console_preview_returns_fact_rows(spark, data_root):
    result = live.stream_console_preview(spark, f"{data_root}/sf0.001")
    assert result.columns == schemas.FACT.fieldNames()
    assert result.count() > 0


def test_forecast_matches_least_squares(spark):
    use_wall_clock(spark)
    # Made-up monthly units: a rising product, a product with a gap month and
    # a product that only sold long ago.
    units = {
        ("Rising", 2024, m): 10 * m for m in range(1, 7)
    } | {("Gappy", 2024, 1): 5, ("Gappy", 2024, 3): 9, ("Gappy", 2024, 6): 2} | {("Old", 2023, 1): 50}
    rows = [
        (i, product, q, Decimal("1.00"), dt.datetime(year, month, 15, 12, 0), Decimal(q))
        for i, ((product, year, month), q) in enumerate(units.items())
    ]
    fact = to_fact(spark.createDataFrame(rows, schemas.SALES))
    got = {r.Product: r for r in forecast_units(fact, window=6).collect()}
    assert set(got) == {"Rising", "Gappy"}
    for product in ("Rising", "Gappy"):
        y = np.array([units.get((product, 2024, m), 0) for m in range(1, 7)], dtype=float)
        slope, intercept = np.polyfit(np.arange(6), y, 1)
        assert got[product].Forecast_Units == pytest.approx(max(intercept + slope * 6, 0.0))
        assert (got[product].Year, got[product].Month) == (2024, 7)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "job",
    [history.sales_by_product, stock.low_stock, stock.refill_by_month, exports.export_reject_counts,
     exports.raw_top_values, live.product_demand_forecast],
)
def test_plans_stay_in_the_jvm(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark, data_root):
    plan = history.sales_by_product(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "product" in read_schema and "sales" in read_schema and "sale_date" in read_schema
    assert "sale_id" not in read_schema and "quantity_sold" not in read_schema


def test_top_values_limits_groups_before_the_shuffle(spark, data_root):
    df = exports.raw_top_values(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("column", ["sale_id", "quantity_sold", "sales"])
def test_quantiles_are_exact(spark, tables, column):
    from shopstream.operators.quantiles import exact_quantiles

    frame = pd.read_parquet(f"{tables}/sale_history.parquet")
    expected = np.percentile(frame[column].dropna().to_numpy(dtype=float), [25, 50, 75])
    df = spark.read.parquet(f"{tables}/sale_history.parquet")
    for accuracy in (100, 10_000):
        got = exact_quantiles(df, {column: frame[column].count()}, (0.25, 0.5, 0.75), accuracy)
        assert got[column] == pytest.approx(list(expected))


def test_quantiles_of_few_values(spark):
    from shopstream.operators.quantiles import exact_quantiles

    df = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, None), (4.0, None, None)], "a double, b double, c double")
    got = exact_quantiles(df, {"a": 3, "b": 2, "c": 0}, (0.25, 0.5, 0.75))
    assert got == {"a": [1.5, 2.0, 3.0], "b": [5.0, 5.0, 5.0], "c": [None, None, None]}


def test_duplicate_rows_in_chunks(spark):
    from shopstream.operators.profile import duplicate_rows

    # Made-up lines: one repeated 25 times, one twice, one once.
    rows = [("a", 1)] * 25 + [("b", 2)] * 2 + [("c", 3)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = sorted(map(tuple, duplicate_rows(df, chunk=4).collect()))
    assert got == [("a", 1)] * 24 + [("b", 2)]


def test_stock_cover_matches_brute_force(spark):
    from shopstream.operators.forecast import stock_cover
    from shopstream.operators.stock import stock_table

    use_wall_clock(spark)
    # Made-up sales: a steady seller, an old seller and a product nobody stocks.
    lines = [("Steady", dt.datetime(2024, 6, d, 10, 0), 2) for d in range(1, 31)]
    lines += [("Old", dt.datetime(2024, 1, 5, 9, 0), 7), ("Unstocked", dt.datetime(2024, 6, 30, 9, 0), 1)]
    rows = [(i, p, q, Decimal("1.00"), t, Decimal(q)) for i, (p, t, q) in enumerate(lines)]
    fact = to_fact(spark.createDataFrame(rows, schemas.SALES))
    levels = spark.createDataFrame([("Steady", 100), ("Old", 10), ("Idle", 5)], "product string, stock_quantity bigint")
    got = {r.Product: r for r in stock_cover(fact, stock_table(levels), days=28).collect()}
    assert set(got) == {"Steady", "Old", "Idle"}
    steady_recent = sum(q for p, t, q in lines if p == "Steady" and t.date() >= dt.date(2024, 6, 3))
    rate = steady_recent / 28
    assert got["Steady"].Daily_Rate == pytest.approx(rate)
    assert got["Steady"].Cover_Days == pytest.approx((100 - 60) / rate)
    assert got["Old"].Cover_Days is None and got["Old"].Remaining_Quantity == 3
    assert got["Idle"].Total_Quantity_Sold == 0 and got["Idle"].Cover_Days is None


def test_describe_text_keeps_empty_columns(spark):
    from shopstream.operators.profile import describe_text

    # Made-up text with a tie for the most frequent value and an all-null column.
    df = spark.createDataFrame([("b", None), ("a", None), ("b", None), ("a", None), ("é", None)], "x string, y string")
    got = {r.Column: tuple(r) for r in describe_text(df).collect()}
    assert got["x"] == ("x", 5, 3, "a", 2)
    assert got["y"] == ("y", 0, 0, None, None)
