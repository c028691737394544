"""Tables made of parts: whole writes only, repeats that add nothing, and merging that readers do not notice."""

from __future__ import annotations

import datetime as dt
import threading
from decimal import Decimal

import pytest

from shopstream import schemas
from shopstream.operators.reports import sales_by_period
from shopstream.sinks.serving import ParquetStore, compact_sales, load_sales_table, read_sales_table, read_sales_totals


def fact(spark, numbers):
    """Made-up sale lines over three months."""
    day = lambda n: dt.date(2024, 1 + n % 3, 1 + n % 28)
    rows = [(n, f"P{n % 4}", 1, Decimal("1.25"), Decimal("1.25"), day(n), day(n).day, day(n).month, 2024) for n in numbers]
    return spark.createDataFrame(rows, schemas.FACT)


def ids(rows):
    return sorted(r["Sale_ID"] for r in rows.select("Sale_ID").collect())


@pytest.fixture()
def store(tmp_path):
    return ParquetStore(str(tmp_path / "serving"))


def test_loads_add_up_and_repeats_add_nothing(spark, store):
    for name, numbers in (("one", range(10)), ("two", range(5, 20)), ("one", range(10)), ("none", ())):
        load_sales_table(fact(spark, numbers), store, name)
    assert ids(read_sales_table(spark, store)) == sorted([*range(10), *range(5, 20)])


def test_compaction_keeps_rows_and_later_writes(spark, store):
    for i in range(4):
        load_sales_table(fact(spark, range(i * 9, i * 9 + 9)), store, f"live-{i}")
    before, totals = ids(read_sales_table(spark, store)), sales_by_period(read_sales_table(spark, store), "month").collect()
    assert compact_sales(spark, store)
    files = read_sales_table(spark, store).select("Month", "_metadata.file_path").distinct()
    assert files.count() == 3 and ids(read_sales_table(spark, store)) == before
    assert sorted(sales_by_period(read_sales_totals(spark, store), "month").collect()) == sorted(totals)
    assert not compact_sales(spark, store)
    load_sales_table(fact(spark, range(9)), store, "live-0")
    load_sales_table(fact(spark, [100]), store, "live-4")
    assert ids(read_sales_table(spark, store)) == [*before, 100]
    assert compact_sales(spark, store) and ids(read_sales_table(spark, store)) == [*before, 100]
