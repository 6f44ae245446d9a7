"""Append-only audit trail: one row of counts per table written."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.plans.store import Store

AUDIT_TABLE = "etl_log"
AUDIT_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType(), False),
    T.StructField("run_timestamp", T.TimestampType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("table_name", T.StringType(), True),
    T.StructField("rows_in", T.LongType(), True),
    T.StructField("rows_out", T.LongType(), True),
    T.StructField("bad_rows", T.LongType(), True),
    T.StructField("notes", T.StringType(), True),
])
REPORT_COLUMNS = ["run_timestamp", "layer", "table_name", "rows_in", "rows_out", "bad_rows"]


@dataclass(frozen=True)
class AuditEntry:
    layer: str
    table_name: str
    rows_in: int
    rows_out: int
    bad_rows: int
    notes: str = ""


class AuditLog:
    """The audit table of a store. Rows are only ever appended; ``log_id`` is
    the previous maximum plus the row's position (one writer at a time)."""

    def __init__(self, store: Store):
        self.store = store

    def ensure(self) -> None:
        """Create the audit table when absent."""
        if getattr(self.store, "_next_log_id", None) is not None:
            return
        if not self.store.is_complete("audit", AUDIT_TABLE):
            empty = self.store.spark.createDataFrame([], AUDIT_SCHEMA)
            self.store.write(empty, "audit", AUDIT_TABLE, mode="append")
            self.store._next_log_id = 1

    def table(self) -> DataFrame:
        return self.store.read("audit", AUDIT_TABLE)

    def _next_id(self) -> int:
        """The next log_id. Read from the table once per store object and then
        counted in memory, as a store has one writer at a time."""
        cached = getattr(self.store, "_next_log_id", None)
        if cached is not None:
            return cached
        top = self.table().agg(F.max("log_id")).first()[0]
        return int(top or 0) + 1

    def append(self, run_ts: dt.datetime, entries: list[AuditEntry]) -> tuple[int, int]:
        """Append entries in order; return the first and last log_id written."""
        self.ensure()
        if not entries:
            return (0, -1)
        first = self._next_id()
        rows = [(first + i, run_ts, e.layer, e.table_name, int(e.rows_in), int(e.rows_out),
                 int(e.bad_rows), e.notes) for i, e in enumerate(entries)]
        df = self.store.spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1)
        self.store.write(df, "audit", AUDIT_TABLE, mode="append")
        self.store._next_log_id = first + len(entries)
        return first, first + len(entries) - 1

    def report(self) -> DataFrame:
        """Every audit row ever written, in insertion order."""
        return self.table().orderBy("log_id")

    def rows_between(self, first: int, last: int) -> DataFrame:
        return self.table().where(F.col("log_id").between(first, last)).orderBy("log_id")
