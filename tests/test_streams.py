"""Tests that streams process each input file exactly once, regardless of arrival order or failures."""

import os
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    collect_by_key,
    make_order_line,
    write_table,
    write_tables,
)
from tillmart import streaming
from tillmart.session import override_settings
from tillmart.sources import PublishedTable, SchemaError
from tillmart.streaming.feeds import DEFAULT_REPLAY_DELIVERIES
from tillmart.streaming.members import get_purchases_to_rank
from tillmart.streaming.sales import LATE_LINES_FOLDER


def fail_on_next_publish(monkeypatch, after_publish: bool) -> None:
    """Fail a micro-batch once its files are written, either just before or just after they are published."""
    original_publish = PublishedTable._publish

    def failing_publish(table, version):
        if after_publish:
            original_publish(table, version)
        raise OSError("power cut")

    monkeypatch.setattr(PublishedTable, "_publish", failing_publish)


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_recovers_from_two_failures_without_data_loss_or_duplicates(
    spark, odd_data, tmp_path, monkeypatch, name
):
    table_name = "birthday_history" if name == "stream_child_record" else "order_lines"
    rows = generate_edge_case_tables(seed=1)[table_name]
    batch_size = len(rows) // 3

    def run_stream():
        return getattr(streaming, name)(
            spark, odd_data, str(tmp_path / "target"), str(tmp_path / "inbox")
        )

    write_table(tmp_path / "inbox/1.parquet", table_name, rows[:batch_size])
    run_stream()
    write_table(
        tmp_path / "inbox/2.parquet", table_name, rows[batch_size : 2 * batch_size]
    )
    for after_publish in (False, True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            fail_on_next_publish(patch, after_publish)
            run_stream()
    write_table(tmp_path / "inbox/3.parquet", table_name, rows[2 * batch_size :])
    assert_matches_definition(run_stream(), odd_data, name)


def test_late_purchase_rewrites_only_rows_whose_rank_changes(spark, no_data, tmp_path):
    target = str(tmp_path / "target")
    inbox = tmp_path / "inbox"
    initial_rows = [
        make_order_line(1, 1, 1, "2023-05-01"),
        make_order_line(3, 1, 1, "2024-05-01"),
        make_order_line(4, 2, 1, "2024-05-01"),
    ]
    for batch_id, rows in enumerate(
        [initial_rows, [make_order_line(2, 1, 1, "2024-01-01"), initial_rows[0]]]
    ):
        write_table(inbox / f"{batch_id}.parquet", "order_lines", rows)
        ranks_df = streaming.stream_purchase_ranks(spark, no_data, target, str(inbox))
    assert collect_by_key(ranks_df, "order_id", "lifetime_rank", "ytd_rank") == {
        1: (1, 1),
        2: (2, 1),
        3: (3, 2),
        4: (1, 1),
    }
    written_df = PublishedTable(spark, target).read_with_outdated()
    assert sorted(row.order_id for row in written_df.collect()) == [1, 2, 3, 3, 4]


def test_new_purchase_does_not_rerank_full_history(spark, no_data, tmp_path):
    target = str(tmp_path / "target")
    inbox = tmp_path / "inbox"
    history = [
        make_order_line(day, 1, 1, date(2023, 1, 1) + timedelta(day))
        for day in range(400)
    ]
    write_table(inbox / "1.parquet", "order_lines", history)
    streaming.stream_purchase_ranks(spark, no_data, target, str(inbox))

    write_table(
        inbox / "2.parquet",
        "order_lines",
        [
            make_order_line(998, 1, 1, "2024-06-01"),
            make_order_line(999, 1, 1, "2025-01-01"),
        ],
    )
    batch_df = spark.read.parquet(str(inbox / "2.parquet")).select(
        "member_id", "order_id", "paid_ts"
    )
    assert get_purchases_to_rank(batch_df, PublishedTable(spark, target)).count() == 3
    ranks_df = streaming.stream_purchase_ranks(
        spark, no_data, target, str(inbox)
    ).filter("order_id > 398")
    assert collect_by_key(ranks_df, "order_id", "lifetime_rank", "ytd_rank") == {
        399: (400, 35),
        998: (401, 36),
        999: (402, 1),
    }


def test_file_delayed_by_months_still_counts_in_its_windows(spark, no_data, tmp_path):
    target = str(tmp_path / "target")
    inbox = tmp_path / "inbox"
    for batch_id, day in enumerate(["2024-06-01", "2024-07-01", "2024-01-01"]):
        write_table(
            inbox / f"{batch_id}.parquet",
            "order_lines",
            [make_order_line(batch_id, 1, 1, day)],
        )
        windows_df = streaming.stream_line_sales_windows(
            spark, no_data, target, str(inbox)
        )
    assert [row.line_count for row in windows_df.collect()] == [1] * 12


def test_windows_use_wall_clock_time_and_late_lines_are_quarantined(spark, tmp_path):
    """The payment time falls in a daylight saving time gap in the session time zone."""
    paid_ts = datetime(2024, 3, 10, 2, 30)
    ingest_times = [
        paid_ts,
        datetime(2024, 3, 11, 2, 30),
        datetime(2024, 3, 11, 2, 30, 0, 1),
        datetime(2024, 3, 10, 2, 29),
    ]
    rows = [
        make_order_line(order_id, 1, 1, "2024-03-10", paid_ts=paid_ts, ingest_ts=ts)
        for order_id, ts in enumerate(ingest_times)
    ]
    source = write_tables(
        tmp_path / "source", order_lines=[*rows, make_order_line(4, 1, 1, None)]
    )
    with override_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        windows_df = streaming.stream_line_sales_windows(
            spark, source, str(tmp_path / "target")
        )
    window_starts = [
        datetime(2024, 3, 9, 6),
        datetime(2024, 3, 9, 12),
        datetime(2024, 3, 9, 18),
        datetime(2024, 3, 10),
    ]
    assert collect_by_key(windows_df, "window_start", "line_count") == dict.fromkeys(
        window_starts, 2
    )
    late_df = PublishedTable(spark, str(tmp_path / "target" / LATE_LINES_FOLDER)).read()
    assert sorted(row.order_id for row in late_df.collect()) == [2, 3, 4]


def test_replay_uses_concurrent_writers_to_avoid_sort(spark, odd_data, monkeypatch):
    """Spark sorts a partitioned write unless the concurrent writer limit exceeds the number of partitions."""
    writer_limits = []
    original_write = DataFrameWriter.parquet

    def record_writer_limit(writer, path, **options):
        if options.get("partitionBy") == "delivery":
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_writer_limit)
    windows_df = streaming.stream_line_sales_windows(spark, odd_data)
    assert len(writer_limits) == 1 and writer_limits[0] > DEFAULT_REPLAY_DELIVERIES
    assert_matches_definition(windows_df, odd_data, "stream_line_sales_windows")


def test_completed_replay_is_not_reprocessed(spark, odd_data, tmp_path):
    for _ in range(2):
        daily_sales_df = streaming.stream_store_daily_sales(
            spark, odd_data, str(tmp_path)
        )
    assert_matches_definition(daily_sales_df, odd_data, "stream_store_daily_sales")


def test_inbox_resumes_after_replay_and_accepts_file_with_old_mtime(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        order_lines=[
            make_order_line(1, 1, 1, "2024-05-01"),
            make_order_line(2, 1, 1, "2024-06-01"),
        ],
    )
    target = str(tmp_path / "target")
    delayed_file = tmp_path / "inbox/held_up.parquet"
    streaming.stream_baskets(spark, source, target)

    write_table(delayed_file, "order_lines", [make_order_line(1, 1, 2, "2024-05-01")])
    mtime = datetime(2024, 5, 1).timestamp()
    os.utime(delayed_file, (mtime, mtime))
    baskets_df = streaming.stream_baskets(
        spark, source, target, str(delayed_file.parent)
    )
    assert collect_by_key(baskets_df, "order_id", "skus") == {1: 2, 2: 1}


def test_stream_accepts_empty_inbox_and_rejects_wrong_schema(spark, no_data, tmp_path):
    target = str(tmp_path / "target")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    assert streaming.stream_baskets(spark, no_data, target, str(inbox)).isEmpty()
    write_table(inbox / "1.parquet", "members", [{"member_id": 1}])
    with pytest.raises(SchemaError, match="order_id is missing"):
        streaming.stream_baskets(spark, no_data, target, str(inbox))


def test_later_delivery_with_missing_column_is_rejected_until_resent(
    spark, no_data, tmp_path
):
    target = str(tmp_path / "target")
    inbox = tmp_path / "inbox"
    write_table(
        inbox / "1 [north].parquet",
        "order_lines",
        [make_order_line(1, 1, 1, "2024-05-01")],
    )
    write_table(inbox / "_upload/part.parquet", "members", [{"member_id": 1}])
    (inbox / "2").mkdir()
    streaming.stream_baskets(spark, no_data, target, str(inbox))

    second_file = inbox / "2/part.parquet"
    rows = [make_order_line(1, 1, 2, "2024-05-01", qty=3)]
    write_table(second_file, "order_lines", rows)
    pq.write_table(pq.read_table(second_file).drop_columns("qty"), second_file)
    with pytest.raises(
        SchemaError, match="inbox/2 of table order_lines: qty is missing"
    ):
        streaming.stream_baskets(spark, no_data, target, str(inbox))

    write_table(second_file, "order_lines", rows)
    assert collect_by_key(
        streaming.stream_baskets(spark, no_data, target, str(inbox)),
        "order_id",
        "net_qty",
    ) == {1: 4}
