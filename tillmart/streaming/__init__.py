"""Streaming jobs that incrementally update a table as files arrive.

Each job takes a ``target`` table path and an ``inbox`` of Parquet files, processes any new files
and returns the table. Reruns are idempotent: a job resumes from its checkpoint and processes each
file exactly once. Without an inbox, it backfills a new target by replaying the source table in
several batches; later runs with an inbox continue from there.
"""

from tillmart.streaming.members import (
    stream_child_record,
    stream_purchase_events,
    stream_purchase_ranks,
    stream_shopper_segment,
)
from tillmart.streaming.sales import (
    stream_baskets,
    stream_enriched_sales,
    stream_line_sales_windows,
    stream_store_daily_sales,
)

__all__ = [
    "stream_baskets",
    "stream_child_record",
    "stream_enriched_sales",
    "stream_line_sales_windows",
    "stream_purchase_events",
    "stream_purchase_ranks",
    "stream_shopper_segment",
    "stream_store_daily_sales",
]
