"""Data quality checks that report issues without modifying the data."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.dates import month_start
from patronage.functions.numbers import percentile_rank, total
from patronage.operators.activity import unify_activity
from patronage.operators.constraints import (
    find_missing_required,
    find_duplicate_keys,
    find_orphan_rows,
)
from patronage.operators.lookup import build_bloom_filter
from patronage.operators.sets import union_all, left_join_fill_zero
from patronage.operators.skew import clear_partitioning_info
from patronage.operators.validation import (
    RECORD_KEY,
    dispatch_by_target_table,
    get_new_records,
    validate_records,
    get_existing_keys,
)
from patronage.sources.literals import create_literal_df
from patronage.sources.schemas import (
    CUSTOMERS,
    ACCEPTED_VALUES,
    INBOUND,
    LOADABLE,
    SOURCE_TAGS,
    SOURCES,
    ActivitySource,
    TableSpec,
)
from patronage.sources.scratch import materialize
from patronage.sources.tables import read_tables


def _get_date_range_aggs() -> list[Column]:
    return [
        F.min("activity_date").alias("first_date"),
        F.max("activity_date").alias("last_date"),
    ]


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls in required columns of inbound records with a known target table and the expected field count."""

    def get_required_names(table: TableSpec) -> Column:
        return F.lit(
            [name if name in table.required else None for name in table.schema.names]
        )

    return (
        read_tables(spark, data_dir)[INBOUND]
        .withColumn("required", dispatch_by_target_table(LOADABLE, get_required_names))
        .filter(F.array_size("field_values") == F.array_size("required"))
        .select("*", F.posexplode("required").alias("index", "column_name"))
        .filter(
            F.col("column_name").isNotNull() & F.get("field_values", "index").isNull()
        )
        .select("record_id", "target_table", "column_name")
        .distinct()
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inbound primary keys that are shared by multiple records or already exist in the target table.

    Redelivery of the same record is not a conflict. ``inbound_versions`` counts distinct payloads per key, which
    distinguishes resends from updates.
    """
    tables = read_tables(spark, data_dir)
    key = F.get("field_values", 0).alias("record_key")
    stored_keys = get_existing_keys(tables).transform(
        build_bloom_filter(tables[INBOUND].select("target_table", key))
    )
    inbound_versions = (
        tables[INBOUND]
        .filter(
            F.col("target_table").isin([table.name for table in LOADABLE])
            & key.isNotNull()
        )
        .groupBy("target_table", "field_values")
        .agg(
            F.count_distinct("record_id").alias("records"),
            F.min("record_id").alias("record_id"),
        )
        .select("target_table", key, "records", "record_id")
    )
    return (
        union_all([inbound_versions, stored_keys])
        .groupBy(*RECORD_KEY)
        .agg(
            F.count_if(F.col("records").isNull()).alias("stored_rows"),
            total("records").alias("inbound_rows"),
            F.count("records").alias("inbound_versions"),
            F.min("record_id").alias("first_record_id"),
        )
        .filter(F.col("stored_rows") + F.col("inbound_rows") > 1)
        .withColumnsRenamed({"target_table": "table_name", "record_key": "key_value"})
    )


def check_stored_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table that violate not-null, primary key or customer foreign key constraints.

    Run this on tables that bypassed the load job, since all other queries assume the first two constraints hold.
    """
    tables = read_tables(spark, data_dir)

    def count_violations(table: TableSpec) -> Iterator[DataFrame]:
        df = tables[table]
        violations_by_constraint = {
            "not_null": find_missing_required(df, table.required).withColumn(
                "row_count", F.lit(1)
            ),
            "primary_key": find_duplicate_keys(df, [table.key]),
        }
        if table is not CUSTOMERS:
            customer_counts = df.groupBy("customer_id").agg(
                F.count("*").alias("row_count")
            )
            violations_by_constraint["foreign_key"] = find_orphan_rows(
                customer_counts, tables[CUSTOMERS]
            )
        for constraint, violations in violations_by_constraint.items():
            label_cols = F.lit(table.name).alias("table_name"), F.lit(constraint).alias(
                "constraint_name"
            )
            yield violations.agg(
                *label_cols, total("row_count").alias("violating_rows")
            )

    return union_all(
        summary for table in LOADABLE for summary in count_violations(table)
    )


def check_orphan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity per source for IDs that are missing from the customers table and therefore not scored."""
    tables = read_tables(spark, data_dir)
    grouped = unify_activity(tables).groupBy("source", "customer_id")
    return find_orphan_rows(
        grouped.agg(F.count("*").alias("orphan_rows"), *_get_date_range_aggs()),
        tables[CUSTOMERS],
    )


def orphan_id_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the likely customer for each orphan ID by ignoring case and surrounding spaces.

    ``candidates`` counts the matching customers; ``matched_customer_id`` is set only if there is exactly one.
    """
    tables = read_tables(spark, data_dir)
    normalized_id = F.lower(F.trim("customer_id")).alias("folded_id")
    totals = (
        unify_activity(tables, "amount")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orphan_rows"),
            total("amount").cast("double").alias("spend_inr"),
        )
    )
    unique_match = F.when(F.count("*") == 1, F.min("customer_id")).alias(
        "matched_customer_id"
    )
    id_lookup = (
        tables[CUSTOMERS]
        .groupBy(normalized_id)
        .agg(F.count("*").alias("candidates"), unique_match)
    )
    return left_join_fill_zero(
        find_orphan_rows(totals, tables[CUSTOMERS]).select("*", normalized_id),
        id_lookup,
    ).drop("folded_id")


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored values that are not among a column's accepted values, with a row count for each."""
    tables = read_tables(spark, data_dir)

    def build_domain_check(column: str, accepted_values: tuple) -> Column:
        value = F.col(column)
        details = F.struct(
            F.lit(column).alias("column_name"), value.cast("string").alias("bad_value")
        )
        return F.when(~value.isin(*accepted_values), details)

    def find_violations(table: TableSpec) -> DataFrame:
        checks = [
            build_domain_check(column, values)
            for column, values in ACCEPTED_VALUES[table].items()
        ]
        invalid_rows = tables[table].filter(F.coalesce(*checks).isNotNull())
        violations = F.inline(F.array_compact(F.array(*checks)))
        return invalid_rows.select(F.lit(table.name).alias("table_name"), violations)

    return (
        union_all(map(find_violations, ACCEPTED_VALUES))
        .groupBy("table_name", "column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def check_double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of duplicate rows that differ only in primary key and inflate spend and activity.

    Rows are first counted by hash to avoid a sort. Only rows with a duplicate hash are then grouped by value.
    """
    tables = read_tables(spark, data_dir)

    def find_duplicates(source: ActivitySource) -> DataFrame:
        activity_date = F.col(source.date_column).cast("date").alias("activity_date")
        hashed = tables[source].withColumn(
            "row_hash", F.xxhash64(*source.schema.names[1:])
        )
        dup_hashes = (
            hashed.groupBy("row_hash")
            .count()
            .filter(F.col("count") > 1)
            .select("row_hash")
        )
        return (
            hashed.join(
                clear_partitioning_info(dup_hashes, "row_hash").hint("shuffle_hash"),
                "row_hash",
                "left_semi",
            )
            .groupBy(*source.schema.names[1:])
            .agg(F.min(source.key).alias("first_key"), F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
            .select(
                F.lit(source.tag).alias("source"),
                "first_key",
                "customer_id",
                activity_date,
                "copies",
            )
        )

    return union_all(map(find_duplicates, SOURCES))


def check_activity_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers with activity before signup, including how many rows predate their cohort month."""
    tables = read_tables(spark, data_dir)
    activity_date = F.col("activity_date")
    return (
        unify_activity(tables)
        .groupBy("customer_id", activity_date)
        .agg(F.count("*").alias("rows"))
        .join(tables[CUSTOMERS], "customer_id")
        .filter(activity_date < F.col("signup_date"))
        .groupBy("customer_id", "signup_date")
        .agg(
            F.min(activity_date).alias("first_activity_date"),
            F.sum("rows").alias("rows_before_signup"),
            total("rows", activity_date < month_start("signup_date")).alias(
                "rows_before_cohort_month"
            ),
        )
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's size, date range and lag behind the freshest one. Stale data can look like inactivity."""
    source_stats = materialize(
        unify_activity(read_tables(spark, data_dir))
        .groupBy("source")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customers"),
            *_get_date_range_aggs(),
        )
    )
    return (
        left_join_fill_zero(
            create_literal_df(spark, zip(SOURCE_TAGS), "source string"), source_stats
        )
        .withColumn("reference_date", source_stats.agg(F.max("last_date")).scalar())
        .withColumn("days_behind", F.datediff("reference_date", "last_date"))
    )


def inbound_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay in days between activity and arrival for each source's loadable records."""
    tables = read_tables(spark, data_dir)
    received_date = F.col("received_at").cast("date")
    activity_date = F.col("activity_date")
    delay = F.col("delay")
    # Pre-aggregate by table and days of delay to keep the window partitions small and the percentiles exact.
    delay_counts = (
        get_new_records(validate_records(tables[INBOUND]), tables, SOURCES)
        .groupBy(
            "target_table", F.datediff(received_date, activity_date).alias("delay")
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(activity_date < month_start(received_date)).alias(
                "earlier_month"
            ),
        )
    )
    table_window = Window.partitionBy("target_table")
    cumulative_counts = delay_counts.withColumns(
        {
            "so_far": F.sum("records").over(table_window.orderBy(delay)),
            "in_all": F.sum("records").over(table_window),
        }
    )

    def get_delay_percentile(percentile: int) -> Column:
        return F.min(
            F.when(
                F.col("so_far") >= percentile_rank(F.col("in_all"), percentile), delay
            )
        )

    return cumulative_counts.groupBy("target_table").agg(
        F.sum("records").alias("records"),
        total("records", delay > 0).alias("late_records"),
        F.sum("earlier_month").alias("earlier_month_records"),
        get_delay_percentile(50).alias("median_days"),
        get_delay_percentile(95).alias("p95_days"),
        F.max(delay).alias("max_days"),
    )
