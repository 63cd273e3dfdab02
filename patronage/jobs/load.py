"""Load inbound text records into the customer table and the five source tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.numbers import total
from patronage.operators.activity import normalize_source
from patronage.operators.constraints import find_missing_required, find_duplicate_keys
from patronage.operators.lookup import build_bloom_filter
from patronage.operators.sets import (
    union_with_precedence,
    union_all,
    left_join_fill_zero,
)
from patronage.operators.validation import (
    dispatch_by_target_table,
    get_raw_field,
    flag_duplicate_keys,
    screen_once,
    get_existing_keys,
    cast_to_table_schema,
)
from patronage.session import run_concurrently
from patronage.sources.literals import create_literal_df
from patronage.sources.schemas import CUSTOMERS, INBOUND, LOADABLE, SOURCES, TableSpec
from patronage.sources.scratch import materialize, spool
from patronage.sources.store import Store
from patronage.sources.tables import Tables, read_tables, get_stored_tables

log = logging.getLogger(__name__)

OUTCOMES_TABLE = "load_outcomes"
QUARANTINE_TABLE = "load_quarantine"
ROW_COUNTS_TABLE = "table_row_counts"
BATCH_VERDICTS_TABLE = "batch_verdicts"
LOADED = "loaded"
_REJECTED = "rejected"
_SALT_BUCKETS = 4096


def _route_records(validated_df: DataFrame) -> DataFrame:
    """Materialize validated records partitioned by ``destination``, so each later write reads only its partition."""
    destination = F.when(F.col("fault").isNull(), F.col("target_table")).otherwise(
        _REJECTED
    )
    return spool(validated_df.withColumn("destination", destination), "destination")


def _split_into_typed_tables(
    routed_df: DataFrame, *passthrough_cols: str
) -> dict[str, DataFrame]:
    destination = F.col("destination")
    return {
        table.name: cast_to_table_schema(
            routed_df.filter(destination == table.name), table, *passthrough_cols
        )
        for table in LOADABLE
    }


def _write_tables(
    store: Store,
    write_fn: Callable[[str, DataFrame], object],
    table_dfs: Mapping[str, DataFrame],
) -> None:
    run_concurrently(
        store.spark, [partial(write_fn, name, df) for name, df in table_dfs.items()]
    )


def count_rows(tables: Tables, **extra_aggs: Column) -> DataFrame:
    """Return the ``row_count`` of the customer table and each source table, by ``table_name``.

    Keyword arguments are additional aggregates over each source's activity, computed in the same pass.
    """
    table_dfs = {CUSTOMERS: tables[CUSTOMERS]} | {
        source: normalize_source(tables[source], source) for source in SOURCES
    }
    combined_df = union_all(
        df.withColumn("table_name", F.lit(table.name))
        for table, df in table_dfs.items()
    )
    table_names_df = create_literal_df(
        combined_df.sparkSession,
        [(table.name,) for table in LOADABLE],
        "table_name string",
    )
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    return left_join_fill_zero(
        table_names_df,
        combined_df.groupBy("table_name").agg(
            F.count("*").alias("row_count"), *agg_exprs
        ),
    )


def create_tables(store: Store, initial: Tables) -> None:
    """Copy any of the six loadable tables that are missing from the store from ``initial``."""
    if missing_tables := {
        table.name: initial[table] for table in LOADABLE if table.name not in store
    }:
        with store.commit():
            _write_tables(store, store.replace, missing_tables)


def append_rows(store: Store, table: TableSpec, df: DataFrame) -> None:
    """Cast typed rows to a table's schema and append them. Any constraint violation aborts the whole append."""
    typed_df = df.select(
        *[F.col(field.name).cast(field.dataType) for field in table.schema]
    )
    with store.commit():
        appended_df = store.append(table.name, typed_df)
        if not find_missing_required(appended_df, table.required).isEmpty():
            raise ValueError(f"rows for {table.name} lack required values")
        if not find_duplicate_keys(
            store.read(table.name, build_bloom_filter(appended_df.select(table.key))),
            [table.key],
        ).isEmpty():
            raise ValueError(f"rows for {table.name} repeat a {table.key}")


def load_records(
    store: Store, screened_df: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Append the valid records from :func:`screen_once` to the six tables and quarantine the rest.

    The load is atomic: all tables change in one commit, so a failure leaves no partial results. It is also
    idempotent: each record's outcome is stored, and records that already have one are skipped.
    Returns :func:`count_rows` for the loaded tables, including ``extra_aggs``.
    """
    validated_df = flag_duplicate_keys(
        screened_df, get_existing_keys(get_stored_tables(store))
    )
    if OUTCOMES_TABLE in store:
        processed_df = store.read(
            OUTCOMES_TABLE, build_bloom_filter(screened_df.select("record_id"))
        )
        validated_df = validated_df.join(processed_df, "record_id", "left_anti")
    routed_df = _route_records(validated_df)
    outcome = F.coalesce("fault", F.lit(LOADED)).alias("outcome")
    dfs_to_append = _split_into_typed_tables(routed_df) | {
        QUARANTINE_TABLE: routed_df.filter(F.col("destination") == _REJECTED).select(
            *INBOUND.schema.names, "fault"
        ),
        OUTCOMES_TABLE: routed_df.select(
            "record_id", "target_table", "record_key", outcome
        ),
    }
    with store.commit():
        _write_tables(store, store.append, dfs_to_append)
        row_counts_df = materialize(count_rows(get_stored_tables(store), **extra_aggs))
        store.replace(ROW_COUNTS_TABLE, row_counts_df.drop(*extra_aggs))
    return row_counts_df


def load(tables: Tables, store: Store, **extra_aggs: Column) -> DataFrame:
    """Load the inbound records into the store's copy of ``tables`` and log the new row counts.

    Returns the row counts with ``extra_aggs``, as :func:`load_records` does.
    """
    setup_tasks = partial(create_tables, store, tables), partial(
        screen_once, tables[INBOUND]
    )
    _, screened_df = run_concurrently(store.spark, setup_tasks)
    row_counts_df = load_records(store, screened_df, **extra_aggs)
    log.info("rows after the load: %s", dict(store.read(ROW_COUNTS_TABLE).collect()))
    return row_counts_df


def load_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the inbound records into copies of the six tables and return each record's outcome.

    One row per record ID: ``loaded``, or the first of ``unknown_table``, ``wrong_length``, ``missing_value``,
    ``bad_value`` and ``duplicate_key`` that applies. Rejected records are stored intact in a quarantine table.
    """
    store = Store(spark, output_dir)
    load(read_tables(spark, data_dir), store)
    return store.read(OUTCOMES_TABLE)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the customer table and each source table, as a sanity check before a refresh."""
    return count_rows(read_tables(spark, data_dir))


def load_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the inbound records and reconcile each table's before and after row counts with the load outcomes."""
    tables = read_tables(spark, data_dir)
    store = Store(spark, output_dir)
    before_df = count_rows(tables).withColumnRenamed("row_count", "rows_before")
    load(tables, store)
    after_df = store.read(ROW_COUNTS_TABLE).withColumnRenamed("row_count", "rows_after")
    is_loaded = F.col("outcome") == LOADED
    outcome_counts_df = (
        store.read(OUTCOMES_TABLE)
        .filter(F.col("target_table").isin([table.name for table in LOADABLE]))
        .groupBy(F.col("target_table").alias("table_name"))
        .agg(
            F.count_if(is_loaded).alias("rows_loaded"),
            F.count_if(~is_loaded).alias("rows_rejected"),
        )
    )
    counts_df = union_all([before_df, outcome_counts_df, after_df])
    return counts_df.groupBy("table_name").agg(
        *[total(name).alias(name) for name in counts_df.columns[1:]]
    )


def _count_orphans_per_batch(
    routed_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Count valid activity records whose customer is in neither the customer table nor the same batch."""
    customer_id = dispatch_by_target_table(
        LOADABLE, lambda table: get_raw_field(table, "customer_id")
    ).alias("customer_id")
    valid_df = routed_df.filter(F.col("destination") != _REJECTED)
    return (
        valid_df.groupBy("batch_id", customer_id)
        .agg(
            F.count("*").alias("records"),
            F.bool_or(F.col("destination") == CUSTOMERS.name).alias("arrives"),
        )
        .filter(~F.col("arrives"))
        .join(
            customers_df.transform(build_bloom_filter(valid_df.select(customer_id))),
            "customer_id",
            "left_anti",
        )
        .groupBy("batch_id")
        .agg(F.sum("records").alias("orphan_records"))
    )


def _filter_to_batches(records_df: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Filter records to the given batches. The join is salted for skew: large batches get many salts, small ones few."""
    salted_df = records_df.withColumn(
        "lane", F.pmod(F.xxhash64(F.shiftright("record_id", 8)), _SALT_BUCKETS)
    )
    salted_keys_df = materialize(
        salted_df.select("batch_id", "lane")
        .distinct()
        .join(batches_df.select("batch_id"), "batch_id")
    )
    return salted_df.join(salted_keys_df, salted_keys_df.columns, "left_semi").drop(
        "lane"
    )


def _unstage_resent_batches(
    store: Store, staged_df: DataFrame, resent_df: DataFrame
) -> None:
    """Remove previously staged batches from the staging tables if they were resent. Usually there are none."""
    if not staged_df.join(resent_df, "batch_id", "left_semi").isEmpty():
        is_retained = F.col("batch_id").isin(
            staged_df.join(resent_df, "batch_id", "left_anti").select("batch_id")
        )
        staging_tables = [f"staged_{table.name}" for table in LOADABLE]
        _write_tables(
            store,
            store.replace,
            {name: store.read(name).filter(is_retained) for name in staging_tables},
        )


def load_batch_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject each batch as a whole, and write accepted batches to ``staged_<table>``.

    Each batch is validated independently against the stored tables. One invalid record rejects the batch;
    orphan records are only counted. Earlier batches are retained unless resent, in which case they are revalidated.
    """
    tables = read_tables(spark, data_dir)
    store = Store(spark, output_dir)
    routed_df = _route_records(
        flag_duplicate_keys(
            screen_once(tables[INBOUND]), get_existing_keys(tables), within=["batch_id"]
        )
    )
    batch_stats_df = routed_df.groupBy("batch_id").agg(
        F.count("*").alias("records"),
        F.count("fault").alias("faulty_records"),
        F.min_by("fault", F.when(F.col("fault").isNotNull(), F.col("record_id"))).alias(
            "first_fault"
        ),
    )
    verdict = F.when(F.col("faulty_records") == 0, "accepted").otherwise("refused")
    verdicts_df = left_join_fill_zero(
        batch_stats_df, _count_orphans_per_batch(routed_df, tables[CUSTOMERS])
    ).withColumn("verdict", verdict)
    is_accepted = F.col("verdict") == "accepted"
    with store.commit():
        previous_verdicts_df = (
            store.read(BATCH_VERDICTS_TABLE) if BATCH_VERDICTS_TABLE in store else None
        )
        store.replace(BATCH_VERDICTS_TABLE, verdicts_df)
        verdicts_df = store.read(BATCH_VERDICTS_TABLE)
        if previous_verdicts_df is not None:
            _unstage_resent_batches(
                store, previous_verdicts_df.filter(is_accepted), verdicts_df
            )
            store.replace(
                BATCH_VERDICTS_TABLE,
                union_with_precedence(verdicts_df, previous_verdicts_df, ["batch_id"]),
            )
        accepted_dfs = _split_into_typed_tables(
            _filter_to_batches(routed_df, verdicts_df.filter(is_accepted)), "batch_id"
        )
        _write_tables(
            store,
            store.append,
            {f"staged_{name}": df for name, df in accepted_dfs.items()},
        )
    return store.read(BATCH_VERDICTS_TABLE)
