"""Every job with reference SQL against that SQL on the sf0.01 tables."""

import os

import pytest

from compare import assert_same, duck_connection
from ledgerlake.operators import gold_sql, report_sql
from ledgerlake.plans import jobs

CASES = {
    "silver_orders": gold_sql.SILVER_ORDERS_SQL,
    "silver_products": gold_sql.SILVER_PRODUCTS_SQL,
    "silver_customers": gold_sql.SILVER_CUSTOMERS_SQL,
    "silver_returns": gold_sql.SILVER_RETURNS_SQL,
    "gold_daily_revenue": gold_sql.DAILY_REVENUE_SUMMARY_SQL,
    "gold_product_performance": gold_sql.PRODUCT_PERFORMANCE_SQL,
    "gold_customer_lifetime_value": gold_sql.CUSTOMER_LIFETIME_VALUE_SQL,
    "gold_city_revenue": gold_sql.CITY_REVENUE_SUMMARY_SQL,
    "gold_return_analysis": gold_sql.RETURN_ANALYSIS_SQL,
    "preview_gold_tables": gold_sql.PREVIEW_GOLD_TABLES_SQL,
}
CASES.update({name[:-4].lower(): getattr(report_sql, name)
              for name in dir(report_sql) if name.endswith("_SQL")})


# The odd tables (nulls, repeated rows and keys) are used when they sit beside
# the scale folders.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks(data_root):
    return {f: duck_connection(os.path.join(data_root, f)) for f in FOLDERS
            if os.path.isdir(os.path.join(data_root, f))}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, ducks, folder, name):
    if folder not in ducks:
        pytest.skip(f"no {folder} tables")
    d = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, d), ducks[folder], CASES[name],
                json_columns=("raw_json", "row_json", "raw_data", "record"))
