"""Validation of inbound records: rows for the six tables, delivered at least once as arrays of strings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from patronage.functions.parsing import parse_value
from patronage.operators.lookup import build_bloom_filter
from patronage.operators.sets import union_all
from patronage.sources.schemas import DATE, LOADABLE, MONEY, SOURCES, TEXT, TableSpec
from patronage.sources.scratch import spool
from patronage.sources.tables import Tables

RECORD_KEY = ("target_table", "record_key")


def get_raw_field(table: TableSpec, column: str) -> Column:
    """Return the raw string value of ``column`` from a record targeting ``table``."""
    return F.get("field_values", table.schema.names.index(column))


def dispatch_by_target_table(
    table_specs: Sequence[TableSpec],
    value_fn: Callable[[TableSpec], Column | int | str],
) -> Column:
    """Return the result of ``value_fn`` for each record's target table, or null if it is not in ``table_specs``."""
    target_table = F.col("target_table")
    case_expr = F.when(target_table == table_specs[0].name, value_fn(table_specs[0]))
    for table in table_specs[1:]:
        case_expr = case_expr.when(target_table == table.name, value_fn(table))
    return case_expr


def _get_validation_error(table: TableSpec) -> Column:
    fields = [(field, get_raw_field(table, field.name)) for field in table.schema]
    missing = [raw_value.isNull() for field, raw_value in fields if not field.nullable]
    unparseable = [
        raw_value.isNotNull() & parse_value(raw_value, field.dataType).isNull()
        for field, raw_value in fields
        if field.dataType != TEXT
    ]
    return (
        F.when(~F.array_size("field_values").eqNullSafe(len(fields)), "wrong_length")
        .when(reduce(or_, missing), "missing_value")
        .when(reduce(or_, unparseable), "bad_value")
    )


def validate_records(inbound: DataFrame) -> DataFrame:
    """Add ``record_key`` and ``fault``, the first row-level validation error, if any."""
    validation_error = dispatch_by_target_table(
        LOADABLE, _get_validation_error
    ).otherwise("unknown_table")
    return inbound.withColumns(
        {"record_key": F.get("field_values", 0), "fault": validation_error}
    )


def screen_once(inbound: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``, validate, and store the result so that later reads can prune columns."""
    return spool(validate_records(inbound.dropDuplicates(["record_id"])))


def get_existing_keys(
    tables: Tables, table_specs: Sequence[TableSpec] = LOADABLE
) -> DataFrame:
    """Return the existing primary keys as ``target_table, record_key``."""
    return union_all(
        tables[table].select(
            F.lit(table.name).alias("target_table"),
            F.col(table.key).alias("record_key"),
        )
        for table in table_specs
    )


def _exclude_existing_keys(
    deduplicated_df: DataFrame, validated_df: DataFrame, existing_keys_df: DataFrame
) -> DataFrame:
    """Drop records whose keys already exist.

    The Bloom filter is built from ``validated_df``, which is cheaper than computing ``deduplicated_df`` twice.
    """
    possible_conflicts_df = existing_keys_df.transform(
        build_bloom_filter(validated_df.select(*RECORD_KEY))
    )
    return deduplicated_df.join(possible_conflicts_df, list(RECORD_KEY), "left_anti")


def flag_duplicate_keys(
    validated_df: DataFrame, existing_keys_df: DataFrame, *, within: Sequence[str] = ()
) -> DataFrame:
    """Set ``fault`` to ``duplicate_key`` for otherwise valid duplicates in the output of :func:`screen_once`.

    For each key not in ``existing_keys_df``, the valid record with the lowest ``record_id`` is accepted,
    separately for each group of the ``within`` columns. Accepted records are joined back by id rather than by
    key, so a heavily duplicated key does not skew the join.
    """
    deduplicated_df = (
        validated_df.filter(F.col("fault").isNull())
        .groupBy(*RECORD_KEY, *within)
        .agg(F.min("record_id").alias("record_id"))
    )
    accepted_df = _exclude_existing_keys(
        deduplicated_df, validated_df, existing_keys_df
    ).select("record_id", F.lit(True).alias("has_key"))
    validation_error = F.coalesce(
        "fault", F.when(F.col("has_key").isNull(), "duplicate_key")
    )
    return (
        validated_df.join(accepted_df, "record_id", "left")
        .withColumn("fault", validation_error)
        .drop("has_key")
    )


def cast_to_table_schema(
    records_df: DataFrame, table: TableSpec, *passthrough_cols: str
) -> DataFrame:
    """Cast valid records to the schema of ``table``, appending ``passthrough_cols`` unchanged."""
    values = [
        get_raw_field(table, field.name).cast(field.dataType).alias(field.name)
        for field in table.schema
    ]
    return records_df.select(*values, *passthrough_cols)


def deduplicate_valid_records(
    validated_df: DataFrame, table_specs: Sequence[TableSpec]
) -> DataFrame:
    """Return the valid record with the lowest ``record_id`` per key for the tables in ``table_specs``.

    Includes the fields used in analyses: ``source``, ``activity_date`` and an optional ``amount`` for activity
    records, and ``signup_date`` for customer records.
    """

    def parse_field(column: str, data_type: DataType) -> Column:
        tables_with_column = [
            table for table in LOADABLE if column in table.schema.names
        ]
        return (
            dispatch_by_target_table(
                tables_with_column, lambda table: get_raw_field(table, column)
            )
            .try_cast(data_type)
            .alias(column)
        )

    activity_date = dispatch_by_target_table(
        SOURCES, lambda source: get_raw_field(source, source.date_column)
    ).try_cast(DATE)
    record = F.struct(
        "record_id",
        "received_at",
        parse_field("customer_id", TEXT),
        parse_field("signup_date", DATE),
        activity_date.alias("activity_date"),
        parse_field("amount", MONEY),
    )
    return (
        validated_df.filter(
            F.col("target_table").isin([table.name for table in table_specs])
            & F.col("fault").isNull()
        )
        # This is a sort-based aggregation, which is fastest with the high-cardinality column first.
        .groupBy("record_key", "target_table")
        .agg(F.min_by(record, "record_id").alias("claim"))
        .select(
            *RECORD_KEY,
            dispatch_by_target_table(SOURCES, lambda source: source.tag).alias(
                "source"
            ),
            "claim.*",
        )
    )


def get_new_records(
    validated_df: DataFrame, tables: Tables, table_specs: Sequence[TableSpec] = LOADABLE
) -> DataFrame:
    """Return the records a load would insert: those from :func:`deduplicate_valid_records` with new keys."""
    return _exclude_existing_keys(
        deduplicate_valid_records(validated_df, table_specs),
        validated_df,
        get_existing_keys(tables, table_specs),
    )
