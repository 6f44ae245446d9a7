"""Plan shape and partition-independence checks."""

import contextlib
import io
import os
import re

from ledgerlake.operators import gold, silver
from ledgerlake.sources.landing import LANDED_TABLES


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _landed(spark, d):
    return {t: spark.read.parquet(os.path.join(d, f"{n}.parquet")) for t, n in LANDED_TABLES.items()}


def test_silver_is_one_narrow_stage_without_python(spark, sf0001):
    for table, df in _landed(spark, sf0001).items():
        text = plan(silver.SILVER_BUILDERS[table](df))
        assert "Exchange" not in text, table
        assert "EvalPython" not in text and "PythonUDF" not in text, table
        assert "* Project" in text and "* Filter" in text, table


def test_silver_scan_reads_only_needed_columns(spark, sf0001):
    orders = _landed(spark, sf0001)["orders"]
    text = plan(silver.silver_orders(orders).select("order_id", "net_revenue"))
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "src_path" not in read and "landed_at" not in read and "customer_id" not in read


def test_gold_has_no_python(spark, sf0001):
    s = {t: silver.SILVER_BUILDERS[t](df) for t, df in _landed(spark, sf0001).items()}
    for name in gold.GOLD_TABLES:
        text = plan(gold.build_gold(name, s))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_gold_results_do_not_depend_on_partitioning(spark, sf0001):
    landed = _landed(spark, sf0001)
    results = []
    for parts in (1, 13):
        s = {t: silver.SILVER_BUILDERS[t](df.repartition(parts)) for t, df in landed.items()}
        results.append({name: sorted(gold.build_gold(name, s).drop("gold_created_at").collect(),
                                     key=lambda r: tuple((v is None, str(v)) for v in r))
                        for name in gold.GOLD_TABLES})
    assert results[0] == results[1]


def test_lines_are_summed_per_customer_at_once(spark, sf0001):
    s = {t: silver.SILVER_BUILDERS[t](df) for t, df in _landed(spark, sf0001).items()}
    text = plan(gold.customer_order_metrics(s["orders"], s["returns"]))
    assert re.search(r"hashpartitioning\(customer_id#\d+, \d+\)", text)
    assert not re.search(r"hashpartitioning\(customer_id#\d+, order_id#\d+", text)
