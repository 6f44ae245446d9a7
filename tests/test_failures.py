"""Runs with a broken table build the rest and name what failed."""

import pytest

from ledgerlake.plans import jobs
from sample import landed_tables


@pytest.fixture(scope="module")
def broken(spark, tmp_path_factory):
    """The sample's landing folder with a product table that lacks its columns."""
    folder = str(tmp_path_factory.mktemp("landing"))
    tables, files = landed_tables(spark)
    names = {"orders": "order_lines", "customers": "customer_profiles", "returns": "return_requests"}
    for table, name in names.items():
        tables[table].write.parquet(f"{folder}/{name}.parquet")
    tables["products"].select("src_path").write.parquet(f"{folder}/product_catalog.parquet")
    files.write.parquet(f"{folder}/landing_files.parquet")
    return folder


@pytest.mark.parametrize("job,built", [
    (jobs.load_bronze, 3), (jobs.load_silver, 3), (jobs.load_gold, 4), (jobs.full_refresh, 10)])
def test_broken_products_leave_the_rest(spark, broken, job, built):
    with pytest.raises(jobs.TablesFailed, match="product") as stopped:
        job(spark, broken)
    assert stopped.value.audit.count() == built
