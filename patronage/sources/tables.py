"""Batch and streaming readers for the input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.schemas import TableSpec
from patronage.sources.store import Store

MAX_BATCH_FILES = 10_000


class Tables:
    """Input DataFrames keyed by table spec, as in ``tables[CUSTOMERS]``. Each is loaded lazily on first access.

    Accepts any reader function, for example ``Tables(lambda table: spark.table(f"crm.{table.name}"))``.
    """

    def __init__(self, read_table: Callable[[TableSpec], DataFrame]) -> None:
        self._open = cache(read_table)

    def __getitem__(self, table: TableSpec) -> DataFrame:
        return self._open(table)


def get_table_path(data_dir: str, table: TableSpec) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the tables in ``data_dir``, read from a load's output store or else from ``<name>.parquet``."""
    store = Store(spark, data_dir)

    def read_table(table: TableSpec) -> DataFrame:
        if table.name in store:
            return store.read(table.name)
        # Select the declared columns, since partition discovery can reorder or add columns.
        return (
            spark.read.schema(table.schema)
            .parquet(get_table_path(data_dir, table))
            .select(*table.schema.names)
        )

    return Tables(read_table)


def get_stored_tables(store: Store) -> Tables:
    """Return a :class:`Tables` backed by ``store``."""
    return Tables(lambda table: store.read(table.name))


def read_parquet_stream(
    spark: SparkSession, table: TableSpec, folder: str, **options: bool | int | str
) -> DataFrame:
    """Read the table's Parquet files in ``folder`` as a stream. ``options`` are passed to Spark's file source."""
    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest one it has read.
    defaults = {"maxFilesPerTrigger": MAX_BATCH_FILES, "maxFileAge": "36500d"}
    stream_df = (
        spark.readStream.schema(table.schema)
        .options(**defaults | options)
        .parquet(folder)
    )
    return stream_df.select(*table.schema.names)
