"""The activity log: five sources of different grain normalized to customer, activity date and source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import to_month_index, from_month_index
from patronage.functions.numbers import MASK_BITS, bit
from patronage.operators.sets import union_all
from patronage.sources.schemas import SOURCE_TAGS, SOURCES, ActivitySource
from patronage.sources.tables import Tables

UNIFIED_VIEW = "customer_activity_unified"
MONTHLY_VIEW = "customer_monthly_activity"


def normalize_source(
    df: DataFrame, source: ActivitySource, *extra_columns: str
) -> DataFrame:
    """Project a source to ``customer_id, activity_date, source``, plus any ``extra_columns`` in its schema."""
    return df.select(
        "customer_id",
        F.col(source.date_column).cast("date").alias("activity_date"),
        F.lit(source.tag).alias("source"),
        *[name for name in extra_columns if name in source.schema.names],
    )


def unify_activity(tables: Tables, *extra_columns: str) -> DataFrame:
    """Union all rows of the five sources. ``extra_columns`` are null for sources that lack them."""
    return union_all(
        normalize_source(tables[source], source, *extra_columns) for source in SOURCES
    )


def get_latest_activity_date(activity: DataFrame) -> date | None:
    """Return the latest activity date, used as the scoring date so results never depend on the system clock.

    It is collected eagerly, reading only the date columns. As a literal it is constant-folded into the window
    bounds and pushed down to Parquet filters, which a join with a single-row DataFrame would not allow.
    """
    return activity.agg(F.max("activity_date")).collect()[0][0]


def source_bit(source: Column) -> Column:
    """Return the bit flag for a source, based on its position in ``SOURCE_TAGS``."""
    return bit(F.find_in_set(source, F.lit(",".join(SOURCE_TAGS))) - 1)


def month_block(month_index: Column) -> Column:
    """Return the index of the bitmask block that contains ``month_index``."""
    return F.floor(month_index / MASK_BITS).cast("int")


def pack_months(activity: DataFrame) -> DataFrame:
    """Encode each customer's active months as ``month_mask``, one long per ``month_block`` of 64 months.

    The shuffle and downstream joins process about one row per customer instead of one per active month.
    """
    month_index = to_month_index("activity_date")
    blocks = activity.groupBy(
        "customer_id", month_block(month_index).alias("month_block")
    )
    return blocks.agg(F.bit_or(bit(month_index)).alias("month_mask"))


def unpack_months(packed_months: DataFrame) -> DataFrame:
    """Explode the bitmasks from :func:`pack_months` into one row per ``activity_month``, keeping other columns."""
    position = F.col("month_position")
    return (
        packed_months.withColumn(
            "month_position", F.explode(F.sequence(F.lit(0), F.lit(MASK_BITS - 1)))
        )
        .filter(F.getbit("month_mask", position) == 1)
        .withColumn(
            "activity_month",
            from_month_index(F.col("month_block") * MASK_BITS + position),
        )
        .drop("month_block", "month_mask", "month_position")
    )


def get_active_months(
    activity: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Return one row per customer and calendar month with activity.

    If ``customers`` is given, restrict the result to those customers and include their columns.
    """
    packed_months = pack_months(activity)
    return unpack_months(
        packed_months
        if customers is None
        else packed_months.join(customers, "customer_id")
    )


def register_views(activity: DataFrame) -> None:
    """Create or replace the temporary views for the activity log and the active months."""
    activity.select("customer_id", "activity_date", "source").createOrReplaceTempView(
        UNIFIED_VIEW
    )
    get_active_months(activity).createOrReplaceTempView(MONTHLY_VIEW)
