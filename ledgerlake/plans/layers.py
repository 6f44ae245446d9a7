"""Layer runs: land bronze, build silver and gold, and the full refresh.

Each table is built, written whole and audited on its own, so one failing
table does not stop the others. Unlike a run that swallows errors, every run
returns the tables that failed, and dependants of a failed or missing table
are skipped rather than built from stale data.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import bronze as bronze_ops
from ledgerlake.operators import gold as gold_ops
from ledgerlake.operators import routed as routed_ops
from ledgerlake.operators import silver as silver_ops
from ledgerlake.plans.audit import REPORT_COLUMNS, AuditEntry, AuditLog
from ledgerlake.plans.store import LAYERS, Store, fresh_folder, stored

log = logging.getLogger(__name__)

SILVER_TABLES = ["orders", "products", "customers", "returns"]


@dataclass
class LayerResult:
    """What a layer run wrote: audit entries in order, and failed tables."""
    layer: str
    entries: list[AuditEntry] = field(default_factory=list)
    failed: dict[str, str] = field(default_factory=dict)
    first_log_id: int = 0
    last_log_id: int = -1

    @property
    def ok(self) -> bool:
        return not self.failed

    @property
    def built(self) -> list[str]:
        return [e.table_name for e in self.entries]


def _ts_literal(run_ts: dt.datetime):
    return F.lit(run_ts).cast("timestamp")


def bootstrap(store: Store) -> AuditLog:
    """Create the audit table when absent. Layer folders appear on first write;
    catalog users may also ``CREATE SCHEMA IF NOT EXISTS`` per entry of LAYERS."""
    audit = AuditLog(store)
    audit.ensure()
    return audit


def _audit(store: Store, run_ts: dt.datetime, result: LayerResult) -> LayerResult:
    first, last = AuditLog(store).append(run_ts, result.entries)
    result.first_log_id, result.last_log_id = first, last
    return result


def _run_concurrently(todo: dict[str, Callable[[], AuditEntry]], result: LayerResult) -> None:
    """Build independent tables of one layer at the same time (Spark runs the
    jobs of several threads side by side), then record their audit entries
    in the given table order. A failing table is recorded, not raised."""
    if not todo:
        return
    with ThreadPoolExecutor(max_workers=min(8, len(todo))) as pool:
        futures = {table: pool.submit(fn) for table, fn in todo.items()}
    for table, fut in futures.items():
        exc = fut.exception()
        if exc is None:
            result.entries.append(fut.result())
        else:
            log.error("%s.%s failed: %s", result.layer, table, exc)
            result.failed[table] = str(exc)


def rows_of_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The rows whose file is listed. The list is stored first: with its true
    size known, a short one reaches every task and the rows are not shuffled."""
    paths = stored(files.select(F.col("path").alias("src_path")), "loadable-files")
    return rows.join(paths, "src_path", "left_semi")


def load_bronze(store: Store, landed: Mapping[str, DataFrame], run_ts: dt.datetime,
                landing_files: DataFrame | None = None,
                tables: list[str] | None = None, other_rows: DataFrame | None = None) -> LayerResult:
    """Land each input as its bronze table, one write and audit row per table.

    ``landed`` maps a bronze table name ('orders', ...) to its landed rows.
    With ``landing_files`` the rows are routed by their file: only rows of
    supported files outside colliding groups land, each in the table named
    after its file. ``other_rows`` holds the rows of files with other names;
    they land as ``<route>/<table name>``.
    """
    result = LayerResult("bronze")
    ts = _ts_literal(run_ts)
    loadable = bronze_ops.loadable_files(landing_files) if landing_files is not None else None

    def land(table: str) -> AuditEntry:
        rows = landed[table]
        if loadable is not None:
            rows = rows_of_files(rows, loadable.where(F.col("table_name") == table))
        obs = Observation(f"bronze_{table}_{uuid.uuid4().hex[:8]}")
        out = bronze_ops.BRONZE_BUILDERS[table](rows, ts).observe(obs, F.count(F.lit(1)).alias("rows"))
        store.write(out, "bronze", table)
        n = int(obs.get["rows"])
        note = "semi-structured route" if table in ("customers", "returns") else "structured route"
        return AuditEntry("bronze", table, n, n, 0, note)

    todo = {}
    for table in bronze_ops.BRONZE_BUILDERS:
        if tables is not None and table not in tables:
            continue
        if table not in landed:
            result.failed[table] = "no input"
            continue
        todo[table] = (lambda t=table: land(t))
    if other_rows is not None:
        todo |= _routed_tables(store, other_rows, ts)
    _run_concurrently(todo, result)
    return _audit(store, run_ts, result)


def _routed_tables(store: Store, rows: DataFrame, ts) -> dict[str, Callable[[], AuditEntry]]:
    """A write for every route and table name found in ``rows``. The rows are
    dealt into one folder per table first, so each table reads only its own."""
    staged = routed_ops.routed_rows(rows, ts)
    folder = fresh_folder(store.spark, "routed")
    staged.write.partitionBy("route", "table_name").parquet(folder)
    dealt = store.spark.read.schema(staged.schema).parquet(folder)

    def land(route: str, table: str) -> AuditEntry:
        obs = Observation(f"routed_{uuid.uuid4().hex[:8]}")
        own = dealt.where((F.col("route") == route) & (F.col("table_name") == table))
        store.write(routed_ops.named_table(own).observe(obs, F.count(F.lit(1)).alias("rows")), "bronze", f"{route}/{table}")
        n = int(obs.get["rows"])
        return AuditEntry("bronze", table, n, n, 0, f"{route.replace('_', '-')} route")

    # One row per table, not per file.
    names = dealt.select("route", "table_name").distinct().orderBy("route", "table_name").collect()
    return {f"{r.route}/{r.table_name}": (lambda r=r: land(r.route, r.table_name)) for r in names}


def load_silver(store: Store, run_ts: dt.datetime,
                available: list[str] | None = None,
                tables: list[str] | None = None) -> LayerResult:
    """Build the four silver tables from bronze. ``available`` names the bronze
    tables written by this run; others count as missing."""
    result = LayerResult("silver")
    ts = _ts_literal(run_ts)

    def build(table: str) -> AuditEntry:
        src = store.read("bronze", table)
        required = silver_ops.REQUIRED_COLUMN[table]
        typed = silver_ops.CLEANERS[table](src)
        obs = Observation(f"silver_{table}_{uuid.uuid4().hex[:8]}")
        observed = typed.observe(
            obs, F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col(required).isNotNull()).alias("rows_out"))
        kept = observed.where(F.col(required).isNotNull()).withColumn("_silver_at", ts)
        store.write(kept, "silver", table)
        rows_in, rows_out = int(obs.get["rows_in"]), int(obs.get["rows_out"])
        return AuditEntry("silver", table, rows_in, rows_out, rows_in - rows_out,
                          f"required {required}")

    todo = {}
    for table in tables or SILVER_TABLES:
        if available is not None and table not in available:
            result.failed[table] = "bronze input missing or failed"
            continue
        todo[table] = (lambda t=table: build(t))
    _run_concurrently(todo, result)
    return _audit(store, run_ts, result)


def load_gold(store: Store, run_ts: dt.datetime,
              available: list[str] | None = None,
              tables: list[str] | None = None) -> LayerResult:
    """Build the five gold tables from silver tables written by this run. Several
    tables that read the order lines share their totals, computed once."""
    result = LayerResult("gold")
    ts = _ts_literal(run_ts)
    totals = None

    def build(table: str) -> AuditEntry:
        needs = gold_ops.GOLD_INPUTS[table]
        silver = {t: store.read("silver", t) for t in needs}
        obs = Observation(f"gold_{table}_{uuid.uuid4().hex[:8]}")
        out = (gold_ops.build_gold(table, silver, ts) if totals is None or "orders" not in needs
               else gold_ops.from_totals(table, totals, silver, ts))
        store.write(out.observe(obs, F.count(F.lit(1)).alias("rows")), "gold", table)
        n = int(obs.get["rows"])
        return AuditEntry("gold", table, n, n, 0, f"from silver {', '.join(needs)}")

    todo = {}
    for table in tables or gold_ops.GOLD_TABLES:
        missing = [t for t in gold_ops.GOLD_INPUTS[table] if available is not None and t not in available]
        if missing:
            result.failed[table] = f"silver input failed: {', '.join(missing)}"
            continue
        todo[table] = (lambda t=table: build(t))
    sharing = [t for t in todo if "orders" in gold_ops.GOLD_INPUTS[t]]
    if len(sharing) > 1:
        totals = _order_totals(store, with_returns="customer_lifetime_value" in sharing)
    _run_concurrently(todo, result)
    return _audit(store, run_ts, result)


def _order_totals(store: Store, with_returns: bool) -> DataFrame | None:
    """The stored totals of the silver orders. None if they can't be built: then
    each table reads the lines itself, and one that fails costs only itself."""
    try:
        returns = store.read("silver", "returns") if with_returns else None
        return stored(gold_ops.order_totals(store.read("silver", "orders"), returns), "order-totals")
    except Exception as why:
        log.warning("gold tables are built without common totals: %s", why)
        return None


@dataclass
class RefreshResult:
    """``files`` tells of each table whose input files could not all be read."""
    layers: list[LayerResult]
    audit: DataFrame
    files: dict[str, str] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return not self.failed

    @property
    def failed(self) -> dict[str, str]:
        return {f"files.{t}": why for t, why in self.files.items()} | {
            f"{r.layer}.{t}": why for r in self.layers for t, why in r.failed.items()}


def full_refresh(store: Store, landed: Mapping[str, DataFrame], run_ts: dt.datetime,
                 landing_files: DataFrame | None = None, other_rows: DataFrame | None = None) -> RefreshResult:
    """Bronze, then silver, then gold, each table replaced whole, each layer
    starting after the previous one's writes completed. Returns this run's
    audit rows and the failures; a rerun after a stop rebuilds every table."""
    bootstrap(store)
    b = load_bronze(store, landed, run_ts, landing_files, other_rows=other_rows)
    s = load_silver(store, run_ts, available=b.built)
    g = load_gold(store, run_ts, available=s.built)
    first = min((r.first_log_id for r in (b, s, g) if r.entries), default=0)
    last = max((r.last_log_id for r in (b, s, g) if r.entries), default=-1)
    audit = AuditLog(store).rows_between(first, last).select(*REPORT_COLUMNS)
    return RefreshResult([b, s, g], audit)


def audit_rows(spark: SparkSession, run_ts: dt.datetime, result: LayerResult) -> DataFrame:
    """A layer run's audit rows as a DataFrame, in the order written."""
    from ledgerlake.plans.audit import AUDIT_SCHEMA
    rows = [(i + 1, run_ts, e.layer, e.table_name, e.rows_in, e.rows_out, e.bad_rows, e.notes)
            for i, e in enumerate(result.entries)]
    return spark.createDataFrame(rows, AUDIT_SCHEMA).select(*REPORT_COLUMNS)


__all__ = ["LAYERS", "LayerResult", "RefreshResult", "bootstrap", "load_bronze", "load_silver",
           "load_gold", "full_refresh", "audit_rows"]
