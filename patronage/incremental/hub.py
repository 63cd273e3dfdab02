"""Upsert new and changed customer records into the customer hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.sets import upsert_rows, union_with_precedence
from patronage.operators.validation import validate_records, cast_to_table_schema
from patronage.sources.schemas import CUSTOMERS, INBOUND
from patronage.sources.scratch import materialize
from patronage.sources.store import Store
from patronage.sources.tables import read_tables

LATEST_RECORDS_TABLE = "crm_winning_records"


def _get_latest_records(records: DataFrame) -> DataFrame:
    agg_exprs = F.max("record_id").alias("record_id"), F.max_by(
        "field_values", "record_id"
    ).alias("field_values")
    return records.groupBy("record_key").agg(*agg_exprs)


def crm_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert inbound customer records into the customer hub and return each row with its change type.

    Unlike a load, which rejects existing keys, this keeps the valid record with the highest ``record_id`` per
    key. Later runs resume from the hub in ``output_dir`` and never overwrite a newer record with an older one.
    """
    tables = read_tables(spark, data_dir)
    store = Store(spark, output_dir)
    hub = tables[CUSTOMERS]
    inbound = validate_records(
        tables[INBOUND].filter(F.col("target_table") == CUSTOMERS.name)
    )
    records = inbound.filter(F.col("fault").isNull()).select(
        "record_key", "record_id", "field_values"
    )
    if CUSTOMERS.name in store:
        hub = union_with_precedence(store.read(CUSTOMERS.name), hub, [CUSTOMERS.key])
    if LATEST_RECORDS_TABLE in store:
        records = records.unionByName(store.read(LATEST_RECORDS_TABLE))
    with store.commit():
        store.replace(LATEST_RECORDS_TABLE, _get_latest_records(records))
        merged = materialize(
            upsert_rows(
                hub,
                cast_to_table_schema(store.read(LATEST_RECORDS_TABLE), CUSTOMERS),
                [CUSTOMERS.key],
            )
        )
        store.replace(CUSTOMERS.name, merged.drop("change_kind"))
    return merged
