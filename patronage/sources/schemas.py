"""Input table definitions. Schemas are always declared, never inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name and schema. Non-nullable columns are required on load."""

    name: str
    schema: StructType

    @property
    def key(self) -> str:
        """The first column, which is the primary key of the customer hub and of every activity source."""
        return self.schema.names[0]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]


@dataclass(frozen=True, eq=False)
class ActivitySource(TableSpec):
    """A source table in which each row is one dated activity for a ``customer_id``."""

    tag: str
    date_column: str


def _build_schema(*, optional: tuple[str, ...] = (), **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in columns.items()
        ]
    )


CUSTOMERS = TableSpec(
    "crm_customers",
    _build_schema(
        customer_id=TEXT,
        signup_date=DATE,
        segment=TEXT,
        region=TEXT,
        acquisition_channel=TEXT,
    ),
)
TRANSACTIONS = ActivitySource(
    "customer_transactions",
    _build_schema(
        transaction_id=TEXT,
        customer_id=TEXT,
        transaction_date=DATE,
        amount=MONEY,
        product_category=TEXT,
        channel=TEXT,
    ),
    tag="transaction",
    date_column="transaction_date",
)
EVENTS = ActivitySource(
    "product_events",
    _build_schema(
        event_id=TEXT, customer_id=TEXT, event_type=TEXT, event_timestamp=TIME
    ),
    tag="event",
    date_column="event_timestamp",
)
WEB_SESSIONS = ActivitySource(
    "web_sessions",
    _build_schema(
        session_id=TEXT,
        customer_id=TEXT,
        session_date=DATE,
        duration_seconds=INT,
        pages_viewed=INT,
        device=TEXT,
    ),
    tag="web_session",
    date_column="session_date",
)
SOCIAL = ActivitySource(
    "social_engagement",
    _build_schema(
        engagement_id=TEXT,
        customer_id=TEXT,
        engagement_date=DATE,
        platform=TEXT,
        engagement_type=TEXT,
    ),
    tag="social",
    date_column="engagement_date",
)
SUPPORT = ActivitySource(
    "support_interactions",
    _build_schema(
        interaction_id=TEXT,
        customer_id=TEXT,
        interaction_date=DATE,
        channel=TEXT,
        resolved=INT,
        csat_score=INT,
        optional=("csat_score",),
    ),
    tag="support",
    date_column="interaction_date",
)

SOURCES = (TRANSACTIONS, EVENTS, WEB_SESSIONS, SOCIAL, SUPPORT)
LOADABLE = (CUSTOMERS, *SOURCES)
SOURCE_TAGS = tuple(sorted(source.tag for source in SOURCES))
CART_EVENT = "add_to_cart"

INBOUND = TableSpec(
    "inbound_records",
    _build_schema(
        record_id=LONG,
        batch_id=LONG,
        received_at=TIME,
        target_table=TEXT,
        field_values=ArrayType(TEXT),
        optional=("target_table", "field_values"),
    ),
)
LEDGER = TableSpec(
    "run_checkpoints",
    _build_schema(
        run_id=TEXT,
        step_name=TEXT,
        status=TEXT,
        row_count=LONG,
        started_at=TIME,
        completed_at=TIME,
        error_message=TEXT,
        optional=("row_count", "started_at", "completed_at", "error_message"),
    ),
)
LEDGER_WRITES = TableSpec(
    "checkpoint_writes",
    _build_schema(
        write_id=LONG,
        run_id=TEXT,
        step_name=TEXT,
        status=TEXT,
        written_at=TIME,
        row_count=LONG,
        error_message=TEXT,
        optional=("row_count", "error_message"),
    ),
)
RUN_LOG = TableSpec(
    "run_log", _build_schema(line_id=LONG, log_line=TEXT, optional=("log_line",))
)

# Accepted column values. These are documented but not enforced on load.
CSAT_SCORES = (1, 2, 3, 4, 5)
ACCEPTED_VALUES = {
    CUSTOMERS: {"segment": ("enterprise", "smb", "individual")},
    TRANSACTIONS: {"channel": ("web", "mobile", "store")},
    SOCIAL: {
        "platform": ("instagram", "twitter", "linkedin"),
        "engagement_type": ("like", "comment", "share"),
    },
    SUPPORT: {
        "channel": ("email", "chat", "phone"),
        "resolved": (0, 1),
        "csat_score": CSAT_SCORES,
    },
}
