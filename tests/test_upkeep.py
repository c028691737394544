"""Monthly loading, repair from the archive and tables by name. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from shopstream import schemas
from shopstream.operators.reports import sales_by_period
from shopstream.operators.sales import to_fact
from shopstream.plans.upkeep import repair_from_archive
from shopstream.session import use_wall_clock
from shopstream.sinks.catalog import create_serving_database, described, fill_by_name
from shopstream.sinks.serving import ParquetStore, load_sales_table, read_sales_table, read_sales_totals

LINE = ("1", "Phone", "2", "1.50", "03/01/24 09:30", "1 Main St")
MONTHS = {
    "a.csv": [LINE, LINE, LINE[:5] + (None,), LINE[:4] + (None, "1 Main St"), (None,) * 6, schemas.EXPORT_HEADERS],
    "b.csv": [LINE, ("2", *LINE[1:]), ("x", *LINE[1:]), ("x", *LINE[1:])],
    "c.csv": [LINE, ("2", *LINE[1:])],
}


def exports(spark, *files):
    return spark.createDataFrame([(*line, f) for f in files for line in MONTHS[f]], schemas.POS_EXPORTS)


def sales(spark, numbers):
    when = lambda n: dt.datetime(2024, 1 + n % 2, 1 + n % 5, 9)
    return spark.createDataFrame([(n, "Phone", 1, Decimal("2.00"), when(n), Decimal("2.00")) for n in numbers], schemas.SALES)


def test_repair_restores_every_copy(spark, tmp_path):
    use_wall_clock(spark)
    store, archive = ParquetStore(str(tmp_path)), [*range(20), 3, 3, 7]
    for name, numbers in (("one", [*range(10), 3, 3, 4]), ("two", [12, 13, 3, 99]), ("three", [14, 15])):
        load_sales_table(to_fact(sales(spark, numbers)), store, name)
    held = lambda: Counter(r["Sale_ID"] for r in read_sales_table(spark, store).collect())
    before = held()
    report = repair_from_archive(spark, store, sales(spark, archive)).collect()
    assert held() == Counter(archive)
    assert sum(r["Rows_Added"] for r in report) == (Counter(archive) - before).total()
    # Line 99 lies on a day that the archive has too.
    assert sum(r["Rows_Removed"] for r in report) == (before - Counter(archive)).total()
    month = lambda rows: sorted(sales_by_period(rows, "month").collect())
    assert month(read_sales_totals(spark, store)) == month(read_sales_table(spark, store))
    again = repair_from_archive(spark, store, sales(spark, archive)).collect()
    assert all(r["Rows_Added"] == r["Rows_Removed"] == 0 and r["Rows_Before"] == r["Rows_After"] for r in again)


def test_tables_by_name_keep_their_rows(spark, tmp_path):
    use_wall_clock(spark)
    create_serving_database(spark, "made_up_shop", str(tmp_path))
    fill_by_name(to_fact(sales(spark, range(3))), "made_up_shop", "sales")
    create_serving_database(spark, "made_up_shop", str(tmp_path))
    fill_by_name(to_fact(sales(spark, range(2))), "made_up_shop", "sales")
    assert {(r["Table_Name"], r["Row_Count"]) for r in described(spark, "made_up_shop").collect()} == {("sales", 5), ("stocks", 0)}


def test_orders_cover_the_forecast(spark):
    from shopstream.operators.stock import on_hand, orders

    fact = spark.createDataFrame([("a", 8), ("b", 50), ("d", 3)], "Product string, Quantity_Sold int")
    stock = spark.createDataFrame([("a", 10), ("b", 20), ("c", 5)], schemas.STOCK)
    moved = spark.createDataFrame([("a", 4), ("d", 9), ("a", -1)], "Product string, Units_In bigint")
    expected = spark.createDataFrame([("a", 7.2), ("b", 3.0), ("d", 6.0), ("e", 9.0)], "Product string, Forecast_Units double")
    got = {r["Product"]: tuple(r)[1:] for r in orders(on_hand(fact, stock, moved), expected).collect()}
    assert got == {"a": (5, 7.2, 3), "b": (-30, 3.0, 3), "c": (5, 0.0, 0), "d": (6, 6.0, 0)}
