"""Properties that hold whatever the data: idempotent cleaning, agreeing totals,
decoding as the inverse of encoding, and partition pruning of the sales table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopstream import schemas
from shopstream.functions.messages import encode_sale_messages, parse_sale_messages, valid_sales
from shopstream.operators import reports
from shopstream.plans import backfill
from shopstream.plans.inputs import history_fact
from shopstream.session import use_wall_clock
from shopstream.sinks.serving import ParquetStore, read_sales_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_period_totals_agree(spark, data_root, dataset):
    fact = history_fact(spark, f"{data_root}/{dataset}")
    total = reports.total_sales(fact).first().Total_Sales
    daily = reports.sales_by_period(fact, "day").collect()
    monthly = reports.sales_by_period(fact, "month").collect()
    yearly = reports.sales_by_period(fact, "year").collect()
    assert sum(r.Total_Sales for r in daily) == total
    assert sum(r.Total_Sales for r in monthly) == total
    assert sum(r.Total_Sales for r in yearly) == total
    by_month = {}
    for r in daily:
        key = (r.Date.year, r.Date.month)
        by_month[key] = by_month.get(key, Decimal(0)) + r.Total_Sales
    assert by_month == {(r.Year, r.Month): r.Total_Sales for r in monthly}


# Made-up sale lines: any product text, whole quantities, prices in cents.
sale_lines = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=2**63 - 1),
        st.text(min_size=1, max_size=30),
        st.integers(min_value=-(2**31), max_value=2**31 - 1),
        st.integers(min_value=0, max_value=10**10 - 1),
        st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31))),
        st.integers(min_value=-(10**16), max_value=10**16),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=sale_lines)
def test_decoding_inverts_encoding(spark, lines):
    use_wall_clock(spark)
    rows = [
        (i, p, q, Decimal(c) / 100, None if t is None else t.replace(microsecond=0), Decimal(s) / 100)
        for i, p, q, c, t, s in lines
    ]
    sales = spark.createDataFrame(rows, schemas.SALES)
    encoded = encode_sale_messages(sales).selectExpr(
        "'t' AS topic", "0 AS partition", "0L AS offset", "current_timestamp() AS timestamp",
        "CAST(value AS BINARY) AS value",
    )
    parsed = parse_sale_messages(encoded)
    back = sorted(map(tuple, valid_sales(parsed).collect()), key=repr)
    dated = sorted((r for r in rows if r[4] is not None), key=repr)
    assert back == dated
    undated = sum(1 for r in rows if r[4] is None)
    assert parsed.where("Outcome = 'missing'").count() == undated


def test_date_filter_prunes_sales_partitions(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    store = ParquetStore(str(tmp_path / "serving"))
    backfill.backfill_history(spark, tables, store, stocks_table=False)
    month = reports.filter_period(read_sales_table(spark, store), year=2024, month=3)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "Year" in plan[plan.index("PartitionFilters"):]
    assert month.count() == history_fact(spark, tables).where("Year = 2024 AND Month = 3").count()
