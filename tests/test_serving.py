"""Serving tables: creation, a rerun of the stock backfill, and reading backfill and live rows together."""

from __future__ import annotations

from shopstream import schemas
from shopstream.plans import backfill, live
from shopstream.sinks.serving import ParquetStore, ensure_serving_tables, read_sales_table, read_stocks_table


def test_tables_are_created_empty(spark, tmp_path):
    store = ParquetStore(str(tmp_path / "serving"))
    ensure_serving_tables(spark, store)
    ensure_serving_tables(spark, store)
    assert read_sales_table(spark, store).count() == 0
    assert read_stocks_table(spark, store).columns == schemas.POSITION.fieldNames()


def test_stock_backfill_rerun_leaves_the_same_table(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    root = str(tmp_path / "serving")
    first = sorted(map(tuple, backfill.backfill_stock_positions(spark, tables, root).collect()))
    second = sorted(map(tuple, backfill.backfill_stock_positions(spark, tables, root).collect()))
    assert first == second
    assert len({row[0] for row in first}) == len(first)


def test_sales_table_combines_backfill_and_stream(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    store = ParquetStore(str(tmp_path / "serving"))
    live.build_serving_store(spark, tables, store, sales=True, stocks=False)
    history_rows = backfill.backfill_sales_table(spark, tables, str(tmp_path / "history")).count()
    all_rows = read_sales_table(spark, store).count()
    live_rows = live.ingest_sale_stream(spark, tables, str(tmp_path / "ingest")).count()
    assert all_rows == history_rows + live_rows
    assert read_sales_table(spark, store).where("Year = 2024 AND Month = 7").count() > 0


def test_feed_reads_the_same_from_a_file_and_a_folder(spark, data_root, tmp_path):
    from shopstream.plans import live
    from shopstream.sources.tables import read_sale_messages

    tables = f"{data_root}/sf0.001"
    read_sale_messages(spark, tables).repartition(3).write.parquet(f"{tmp_path}/sale_messages.parquet")
    for job in (live.stream_sales_archive, live.stream_message_quality):
        assert sorted(map(str, job(spark, str(tmp_path)).collect())) == sorted(map(str, job(spark, tables).collect()))


def test_second_run_on_one_store_changes_nothing(spark, data_root, tmp_path):
    from shopstream.plans.live import build_serving_store
    from shopstream.session import use_wall_clock
    from shopstream.sinks.serving import ParquetStore, read_sales_table, read_stocks_table

    use_wall_clock(spark)
    store = ParquetStore(str(tmp_path / "store"))
    results = []
    for _ in range(2):
        build_serving_store(spark, f"{data_root}/sf0.001", store)
        results.append([sorted(map(str, read(spark, store).collect())) for read in (read_sales_table, read_stocks_table)])
    assert results[0] == results[1]


def test_a_failing_stream_stops_only_its_companions(spark, tmp_path):
    import pytest

    from shopstream.streaming.ingest import await_all

    def start(name, work):
        feed = spark.readStream.format("rate").load()
        return feed.writeStream.foreachBatch(work).option("checkpointLocation", f"{tmp_path}/{name}").start()

    def fail(batch, number):
        raise ValueError("made-up failure")

    other, companion = (start(n, lambda batch, number: None) for n in ("other", "companion"))
    with pytest.raises(Exception, match="made-up failure"):
        await_all(spark, [companion, start("failing", fail)])
    assert other.isActive and not companion.isActive
    other.stop()
