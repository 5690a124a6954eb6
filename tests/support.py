"""Helpers for building small test tables and comparing a job's output with its SQL definition."""

import io
import os
from contextlib import redirect_stdout
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tillmart.definitions import load_sql_definition
from tillmart.sources import SCHEMAS


def get_sample_data_path(scale_factor: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_order_line(
    order_id: int,
    member_id: int | None,
    sku_id: int | None,
    day: str | date | None,
    **overrides,
) -> dict:
    """Build a valid, reportable order line for one unit, paid at noon and ingested a minute later."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    noon = datetime.combine(day or date(2024, 1, 1), time(12))
    return {
        "order_id": order_id,
        "member_id": member_id,
        "sku_id": sku_id,
        "store_id": 1,
        "distributor": "D1",
        "paid_ts": day and noon,
        "txn_date": day,
        "cal_year": day and day.year,
        "cal_month": day and day.month,
        "fiscal_year": day and day.isocalendar().year,
        "fiscal_week": day and day.isocalendar().week,
        "qty": 1,
        "list_amount": Decimal(100),
        "is_list_sale": 1,
        "is_effective": True,
        "product_line": "CITY",
        "ingest_ts": noon + timedelta(minutes=1),
        **overrides,
    }


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all eight source tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def collect_by_key(df: DataFrame, key: str, *columns: Column | str) -> dict:
    """Map each row's unique key to the selected column's value, or to a tuple for multiple columns."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def assert_matches_definition(
    actual_df: DataFrame, data_dir: str, job_name: str
) -> None:
    assert_same_rows(actual_df, run_sql(data_dir, load_sql_definition(job_name)))


def assert_same_rows(actual_df: DataFrame, expected_table: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point differences."""
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected_table.schema, True).simpleString()
    )
    actual_rows = _to_sorted_rows(actual_df.toArrow())
    expected_rows = _to_sorted_rows(expected_table)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-12)
    return found == wanted
