"""Stored current-state tables kept up to date by merging new landed files.

Parquet has no MERGE, so each merge writes the merged state as the next
numbered version of the table (``<table>/v000001``, ``v000002``, ...) and
readers take the newest completely written version. A merge stopped
part-way leaves an incomplete version that is never read; the next merge
starts again from the last complete one. Old versions stay until the caller
removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake.operators import upserts
from ledgerlake.plans.store import Store, path_exists

STATE_LAYER = "silver"


class VersionedTable:
    """A table whose writes are new numbered versions."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self.name = name

    def _version_path(self, n: int) -> str:
        return f"{self.store.path(STATE_LAYER, self.name)}/v{n:06d}"

    def _complete(self, n: int) -> bool:
        return path_exists(self.store.spark, self._version_path(n) + "/_SUCCESS")

    def latest_version(self) -> int:
        """The newest completely written version, 0 when there is none."""
        n = 0
        while path_exists(self.store.spark, self._version_path(n + 1)):
            n += 1
        while n > 0 and not self._complete(n):
            n -= 1
        return n

    def read(self) -> DataFrame | None:
        n = self.latest_version()
        return self.store.spark.read.parquet(self._version_path(n)) if n else None

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version after every existing folder."""
        n = 0
        while path_exists(self.store.spark, self._version_path(n + 1)):
            n += 1
        df.write.mode("overwrite").parquet(self._version_path(n + 1))
        return n + 1


def upsert_customer_profiles(store: Store, new_rows: DataFrame) -> DataFrame:
    """Merge landed customer records into the stored current profiles:
    new ids are inserted, changed ids take the later record, and merging the
    same file again changes nothing. Returns the current profiles."""
    state_t = VersionedTable(store, "customer_state")
    versions_t = VersionedTable(store, "customer_versions")
    incoming, new_versions = upserts.customer_state(new_rows), upserts.customer_versions(new_rows)
    state, versions = state_t.read(), versions_t.read()
    merged = incoming if state is None else upserts.merge_customer_state(state, incoming)
    all_versions = new_versions if versions is None else versions.unionByName(new_versions).distinct()
    state_t.commit(merged)
    versions_t.commit(all_versions)
    return upserts.latest_profiles(state_t.read(), versions_t.read()).drop("raw_record")


def upsert_product_catalog(store: Store, new_rows: DataFrame) -> DataFrame:
    """Merge landed workbook rows into the stored current catalog; a
    workbook merged twice changes nothing. Returns the current catalog."""
    state_t = VersionedTable(store, "product_state")
    incoming = upserts.product_file_state(new_rows)
    state = state_t.read()
    state_t.commit(incoming if state is None else upserts.merge_product_state(state, incoming))
    return upserts.latest_catalog(state_t.read())


def append_profile_history(store: Store, new_rows: DataFrame) -> DataFrame:
    """Merge landed customer records into the stored history, closing
    superseded versions. The landings behind it are stored as well, so a file
    that comes late or again leaves the history of one pass. Returns it."""
    landings_t, history_t = VersionedTable(store, "customer_landings"), VersionedTable(store, "customer_history")
    incoming, stored = upserts.customer_landings(new_rows), landings_t.read()
    landings_t.commit(incoming if stored is None else upserts.merge_landings(stored, incoming))
    history_t.commit(upserts.history_of(landings_t.read()))
    return history_t.read()
