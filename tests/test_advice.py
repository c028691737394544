"""Refill advice ahead of time, forecasts replayed over the past, unknown products and rejected export lines."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from shopstream import schemas
from shopstream.operators import forecast, stock
from shopstream.plans import live

FACT = "Product string, Year int, Month int, Date date, Quantity_Sold int"


def sales(*lines):
    """Fact rows from (product, month of 2024, units)."""
    return [(product, 2024, month, dt.date(2024, month, 3), units) for product, month, units in lines]


def test_replayed_forecasts_use_earlier_months_only(spark):
    steady = [("pen", m, 10 * m) for m in range(1, 9)]
    fact = spark.createDataFrame(sales(*steady, ("pen", 8, 5), ("cap", 7, 4), ("new", 8, 9)), FACT)
    got = {(r.Product, r.Month): r for r in forecast.replayed_forecasts(fact, 2024 * 12 + 6, 2024 * 12 + 7).collect()}
    assert set(got) == {("pen", 7), ("pen", 8), ("cap", 8)}
    assert [got["pen", m].Forecast_Units for m in (7, 8)] == pytest.approx([70, 80])
    pen, cap = got["pen", 8], got["cap", 8]
    assert (pen.Actual_Units, pen.Last_Month_Units, pen.Recent_Units, pen.Cumulative_Units) == (85, 70, 270, 280)
    line = np.polyval(np.polyfit(range(6), [0, 0, 0, 0, 0, 4], 1), 6)
    assert (cap.Actual_Units, cap.Last_Month_Units, cap.Forecast_Units) == (0, 4, pytest.approx(line))


def test_refill_is_advised_before_stock_runs_out(spark):
    fact = spark.createDataFrame(sales(*[(p, m, 10) for p in ("pen", "cap", "unknown") for m in range(1, 7)]), FACT)
    levels = spark.createDataFrame([("pen", 70), ("cap", 100), ("unsold", 5)], "Product string, Stock_Quantity bigint")
    got = {(r.Product, r.Month): tuple(r)[3:] for r in forecast.refill_with_next_month(fact, levels, 2024, 7).collect()}
    assert len(got) == 14
    assert got["pen", 6] == (10, 1, 60, None, False)
    assert got["pen", 7] == (None, None, 60, pytest.approx(10), True)
    assert got["cap", 7] == (None, None, 60, pytest.approx(10), False)


def test_forecasts_are_near_what_sold(spark, data_root):
    rows = live.forecast_accuracy(spark, f"{data_root}/sf0.1").collect()
    error = sum(abs(r.Forecast_Units - r.Actual_Units) for r in rows)
    assert 0 < error <= 1.5 * sum(abs(r.Last_Month_Units - r.Actual_Units) for r in rows)


def test_unknown_products_get_the_name_meant(spark):
    units = [("Café", 1), (" café", 2), ("cafe", 3), ("PEN ", 4), ("pen", 5), ("Lost", 6)]
    levels = [("Café", 9), ("pen", 9), ("Pen", 9), ("", 9)]
    got = stock.unstocked_products(
        spark.createDataFrame(units, "Product string, Total_Quantity_Sold bigint"), spark.createDataFrame(levels, "Product string, Stock_Quantity bigint")
    )
    assert {tuple(r) for r in got.collect()} == {(" café", 2, "Café"), ("cafe", 3, None), ("PEN ", 4, "Pen"), ("Lost", 6, None)}


def test_units_of_unknown_products_complete_the_stock_table(spark, data_root):
    tables = f"{data_root}/odd"
    unknown = sum(r.Units_Sold for r in live.unstocked_sales(spark, tables).collect())
    known = sum(r.Total_Quantity_Sold for r in live.combined_stock_positions(spark, tables).collect())
    lines = live.complete_history(spark, tables).unionByName(live.feed_sales(spark, tables))
    assert unknown + known == sum(r.Total_Quantity_Sold for r in stock.units_by_product(lines).collect())


def test_rejected_lines_are_kept_once_across_files_and_restarts(spark, tmp_path):
    """Export lines made up for the test; the second file lands after the first run."""
    good = ("1", "pen", "1", "2.50", "01/02/24 10:00", "here")
    bad, worse = ("x", *good[1:]), (*good[:2], None, *good[3:])
    files = [[good, bad, bad, (None,) * 6, schemas.EXPORT_HEADERS], [bad, worse, good]]
    for number, lines in enumerate(files):
        rows = spark.createDataFrame([(*line, f"{number}.csv") for line in lines], schemas.POS_EXPORTS)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/exports")
        got = live.export_rejects_of_folder(spark, f"{tmp_path}/exports", f"{tmp_path}/store").collect()
        expected = [(*bad, "order_id_invalid"), (*worse, "quantity_ordered_missing")][: number + 1]
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
