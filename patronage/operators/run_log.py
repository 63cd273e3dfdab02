"""Parse, format and aggregate the JSON Lines log of refresh runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import iso_timestamp
from patronage.functions.parsing import parse_instant
from patronage.operators.ledger import COMPLETED, FAILED, RUNNING, STEP_NAMES
from patronage.operators.sets import union_all

# Maps each ledger status to its log event type.
STEP_EVENTS = {
    RUNNING: "step_started",
    COMPLETED: "step_completed",
    FAILED: "step_failed",
}

# Field names and data types across all event types.
EVENT_SCHEMA = {
    "timestamp": "STRING",
    "event_type": "STRING",
    "run_id": "STRING",
    "step": "STRING",
    "row_count": "BIGINT",
    "error": "STRING",
    "reason": "STRING",
    "detail": "STRING",
    "resume": "BOOLEAN",
    "steps_to_skip": "ARRAY<STRING>",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _strict_cast(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, or null on a type mismatch. A plain cast would coerce between 7 and "7"."""
    actual_type = F.schema_of_variant(value)
    converted = value.try_cast(data_type)
    if data_type.startswith("ARRAY"):
        return F.when(
            actual_type.isin(data_type, "ARRAY<VOID>")
            & F.forall(converted, F.isnotnull),
            converted,
        )
    return F.when(actual_type == data_type, converted)


def _with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, using a generator so Spark does not recompute the struct for each use."""
    return df.select("*", F.inline(F.array(struct)))


def _with_json_keys(lines_df: DataFrame) -> DataFrame:
    """Add the known keys as variant columns, all null unless the line is exactly one well-formed JSON object.

    ``from_json`` is lenient in two ways. It ignores content after the first value, so the line is wrapped in
    an array ending in a sentinel (the line's hash), which is parsed only if there is no trailing content. It
    also continues past some errors inside a value, reporting them only in the corrupt record column.

    Variant parsing rejects some valid JSON, such as objects with duplicate keys. A line that fails is therefore
    revalidated without variant conversion, and if it is well-formed, its keys are converted individually.
    """
    sentinel = F.xxhash64("log_line").cast("string")
    wrapped_json = F.concat(
        F.lit('{"objects":['), "log_line", F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )

    def parse(*keys: str) -> Column:
        fields_ddl = "".join(f"`{key}` VARIANT, " for key in keys)
        return F.from_json(
            wrapped_json,
            f"objects ARRAY<STRUCT<{fields_ddl}seal STRING>>, corrupt STRING",
            _STRICT_JSON_OPTIONS,
        )

    def is_well_formed(parsed: Column) -> Column:
        return parsed.corrupt.isNull() & (F.get(parsed.objects, 1).seal == sentinel)

    fallback_fields = [
        F.from_json("log_line", f"`{key}` VARIANT", _STRICT_JSON_OPTIONS)[key].alias(
            key
        )
        for key in EVENT_SCHEMA
    ]
    fields = F.when(
        is_well_formed(F.struct("objects", "corrupt")),
        F.get("objects", 0).dropFields("seal"),
    )
    fields = fields.when(
        F.exists(F.array(parse()), is_well_formed), F.struct(*fallback_fields)
    )
    return _with_struct_fields(
        _with_struct_fields(lines_df, parse(*EVENT_SCHEMA)), fields
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``log_line`` with ``is_valid``, ``logged_at`` and the remaining fields of ``EVENT_SCHEMA``.

    A valid line is a single well-formed JSON object with an event type and a parseable timestamp; any other
    line yields nulls. A field of the wrong type becomes null without invalidating the line.
    """
    values = {
        key: _strict_cast(F.col(key), data_type)
        for key, data_type in EVENT_SCHEMA.items()
    }
    raw_timestamp = F.when(values["event_type"].isNotNull(), values.pop("timestamp"))
    events_df = _with_struct_fields(
        _with_json_keys(lines_df), F.struct(raw_timestamp.alias("time_text"))
    )
    is_valid = F.col("logged_at").isNotNull()
    return _with_struct_fields(
        events_df, F.struct(parse_instant(F.col("time_text")).alias("logged_at"))
    ).select(
        *lines_df.drop("log_line").columns,
        is_valid.alias("is_valid"),
        "logged_at",
        *[F.when(is_valid, value).alias(key) for key, value in values.items()],
    )


def format_step_events(ledger_writes_df: DataFrame) -> DataFrame:
    """Serialize each start, completion or failure as a ``log_line`` with only that event's keys, keeping nulls."""
    timestamp = iso_timestamp(F.col("written_at")).alias("timestamp")
    extra_fields = {
        RUNNING: [],
        COMPLETED: ["row_count"],
        FAILED: [F.col("error_message").alias("error")],
    }

    def format_line(status: str) -> Column:
        event_type = F.lit(STEP_EVENTS[status]).alias("event_type")
        event = F.struct(
            timestamp,
            event_type,
            "run_id",
            F.col("step_name").alias("step"),
            *extra_fields[status],
        )
        return F.when(
            F.col("status") == status, F.to_json(event, {"ignoreNullFields": "false"})
        )

    loggable_df = ledger_writes_df.filter(F.col("status").isin(*STEP_EVENTS))
    return loggable_df.select(
        F.coalesce(*map(format_line, STEP_EVENTS)).alias("log_line")
    )


def get_logged_step_statuses(events_df: DataFrame) -> DataFrame:
    """Return the ``status`` and ``row_count`` from the latest step event for each run and step."""
    event_type = F.col("event_type")
    status = F.coalesce(
        *[F.when(event_type == event, status) for status, event in STEP_EVENTS.items()]
    )
    return (
        events_df.select(
            "line_id",
            "run_id",
            F.col("step").alias("step_name"),
            status.alias("status"),
            "row_count",
        )
        .dropna(subset=["run_id", "step_name", "status"])
        .groupBy("run_id", "step_name")
        .agg(F.max_by(F.struct("status", "row_count"), "line_id").alias("last"))
        .select("run_id", "step_name", "last.*")
    )


def events_to_run_totals(events_df: DataFrame) -> DataFrame:
    """Convert each valid event to a partial aggregate of its run's totals."""
    event_type = F.col("event_type")
    is_failure = event_type == STEP_EVENTS[FAILED]
    is_completed = event_type == STEP_EVENTS[COMPLETED]
    return events_df.select(
        "run_id",
        (event_type == STEP_EVENTS[RUNNING]).cast("long").alias("step_starts"),
        is_failure.cast("long").alias("failures"),
        (event_type == "resume_started").cast("long").alias("resumes"),
        F.col("logged_at").alias("first_logged_at"),
        F.col("logged_at").alias("last_logged_at"),
        F.when(is_completed & F.col("step").isNotNull(), F.array("step")).alias(
            "completed_steps"
        ),
        F.struct("line_id", is_failure.alias("is_failure")).alias("last_line"),
    )


def aggregate_run_totals(*totals_dfs: DataFrame) -> DataFrame:
    """Compute each run's state from :func:`events_to_run_totals` output and earlier results of this function."""
    steps = F.array_distinct(F.flatten(F.collect_set("completed_steps")))
    last_line = F.max("last_line")
    state = (
        F.when(F.size(steps) >= len(STEP_NAMES), "finished")
        .when(last_line.is_failure, "failed")
        .otherwise("open")
    )
    return (
        union_all(totals_dfs)
        .groupBy("run_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("step_starts", "failures", "resumes")
            ],
            F.size(steps).cast("long").alias("steps_completed"),
            F.min("first_logged_at").alias("first_logged_at"),
            F.max("last_logged_at").alias("last_logged_at"),
            state.alias("run_state"),
            steps.alias("completed_steps"),
            last_line.alias("last_line"),
        )
    )
