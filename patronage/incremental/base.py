"""Base class for tables that are maintained incrementally from inbound records."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.activity import unify_activity
from patronage.operators.lookup import anti_join_table
from patronage.operators.ranking import split_by_range
from patronage.operators.validation import RECORD_KEY, get_new_records, validate_records
from patronage.session import run_concurrently
from patronage.sources.layout import partition_by_hash
from patronage.sources.schemas import INBOUND, LOADABLE, TableSpec
from patronage.sources.scratch import materialize
from patronage.sources.store import Store
from patronage.sources.tables import Tables


class IncrementalTable(ABC):
    """A named table in a store, along with the compact state needed to update it incrementally.

    ``build`` and ``update`` run inside the caller's commit, so the result, its state and the log of
    applied records are updated atomically.
    """

    inputs: tuple[TableSpec, ...] = LOADABLE

    def __init__(self, store: Store, name: str) -> None:
        self.store = store
        self.name = name
        self._start = f"{name}_at_start"
        self._applied = f"{name}_applied"

    @abstractmethod
    def build(self, activity: DataFrame, tables: Tables) -> None:
        """Build the table and its state from the full activity history and the customer hub in ``tables``."""

    @abstractmethod
    def update(self, activity: DataFrame, newcomers: DataFrame) -> None:
        """Apply a batch of new activity, including its ``amount``, and new customer hub rows."""

    def read(self) -> DataFrame:
        return self.store.read(self.name)

    def read_start(self) -> DataFrame:
        """Read the snapshot taken when :meth:`catch_up` first built the table."""
        return self.store.read(self._start)

    def apply(self, records: DataFrame, num_batches: int = 1) -> None:
        """Apply loadable records in batches of ascending ``record_id``, with one commit per batch.

        Previously applied keys are skipped; they are looked up once rather than per batch.
        ``records`` is read several times, so materialize it first.
        """
        if self._applied in self.store:
            records = materialize(
                anti_join_table(records, self.store, self._applied, RECORD_KEY)
            )
        for batch in split_by_range(records, "record_id", num_batches):
            with self.store.commit():
                new_records = self.store.append(
                    self._applied,
                    batch,
                    partition_by_hash(self.store.spark, "record_key"),
                )
                if new_records.inputFiles():
                    is_activity = F.col("source").isNotNull()
                    self.update(
                        new_records.filter(is_activity).select(
                            "customer_id", "activity_date", "source", "amount"
                        ),
                        new_records.filter(~is_activity).select(
                            "customer_id", "signup_date"
                        ),
                    )
                    self.store.compact(self._applied)

    def catch_up(self, tables: Tables, num_batches: int) -> None:
        """Build the table if needed, then apply the inbound records in batches of ascending ``record_id``.

        Later calls may add inbound records but must use the same base tables: a record whose key already
        exists in them is treated as a duplicate.
        """

        def ensure_initialized() -> None:
            if self._start not in self.store:
                with self.store.commit():
                    self.build(unify_activity(tables, "amount"), tables)
                    self.store.snapshot(self.name, self._start)

        loadable = get_new_records(
            validate_records(tables[INBOUND]), tables, self.inputs
        )
        _, records = run_concurrently(
            self.store.spark, [ensure_initialized, lambda: materialize(loadable)]
        )
        self.apply(records, num_batches)
