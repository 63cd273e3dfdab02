"""Customer analytics on Apache Spark: retention, lifetime value and churn risk from five activity sources."""

from patronage.functions.rules import Rules
from patronage.operators.cohorts import Cohorts
from patronage.operators.customer_base import CustomerBase
from patronage.session import build_session
from patronage.sources.store import Store
from patronage.sources.tables import Tables, read_tables

__all__ = [
    "Cohorts",
    "CustomerBase",
    "Rules",
    "Store",
    "Tables",
    "build_session",
    "read_tables",
]
__version__ = "0.2.0"
