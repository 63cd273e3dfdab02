"""Test data builders and helpers for comparing Spark results with DuckDB."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from patronage.plain_sql import render_sql
from patronage.sources.schemas import INBOUND, LEDGER, LEDGER_WRITES, LOADABLE, RUN_LOG
from patronage.sources.store import Store

ALL_TABLES = (*LOADABLE, INBOUND, LEDGER, LEDGER_WRITES, RUN_LOG)
# Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}
_key_counter = count()

day = date.fromisoformat
moment = datetime.fromisoformat


def customer(customer_id, signup="2025-01-01", segment="smb", channel="organic"):
    return customer_id, day(signup), segment, "North", channel


def make_purchase(customer_id, transaction_date, amount="100.00"):
    return (
        f"t{next(_key_counter)}",
        customer_id,
        day(transaction_date),
        Decimal(amount),
        "home",
        "web",
    )


def event(customer_id, timestamp, event_type="login"):
    return f"e{next(_key_counter)}", customer_id, event_type, moment(timestamp)


def make_inbound_record(record_id, table, values, batch_id=1):
    return (
        record_id,
        batch_id,
        moment("2026-01-15T12:00:00"),
        getattr(table, "name", table),
        values,
    )


def write_table(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(table.schema.toNullable())), path
    )


def write_tables(data_dir, rows_by_table, skip=None):
    """Write all input tables except ``skip`` to ``data_dir``. Tables with no rows given are written empty."""
    for table in set(ALL_TABLES) - {skip}:
        write_table(
            f"{data_dir}/{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


@contextmanager
def session_settings(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def stop_at_commit(version, just_after=False):
    """Inject a failure when a store commits ``version`` and assert that the block raises it.

    The failure occurs once all data files are written: before the commit, or after it if ``just_after`` is set.
    """
    original_commit = Store.commit

    @contextmanager
    def failing_commit(store):
        should_fail = store.version + 1 == version
        with original_commit(store):
            yield
            if should_fail and not just_after:
                raise OSError("made-up stop")
        if should_fail:
            raise OSError("made-up stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(Store, "commit", failing_commit)
        yield


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB and return its schema, in Spark ``dtypes`` format, and its rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def fetch_sql_rows(data_dir, query_name, columns="*"):
    return run_sql(data_dir, f"SELECT {columns} FROM (\n{render_sql(query_name)})")[1]


def _sort_key(row):
    return [repr(value) for value in row if not isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance=1e-12):
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for actual_val, expected_val in zip(actual_row, expected_row, strict=True):
            are_floats = isinstance(actual_val, float) and isinstance(
                expected_val, float
            )
            matches = (
                math.isclose(actual_val, expected_val, rel_tol=tolerance)
                if are_floats
                else actual_val == expected_val
            )
            assert matches, f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, query_name):
    expected_dtypes, expected_rows = run_sql(data_dir, render_sql(query_name))
    assert df.dtypes == expected_dtypes
    assert_same_rows(df.collect(), expected_rows)
