"""Relational stores through Spark's JDBC data source.

Gold tables can be replaced in an external database in batches of 500 rows,
one connection per partition; tables can be read back in parallel ranges of
a numeric column, or through a query run at the source. Drivers are the
caller's: pass the JDBC URL and connection properties (user, password,
driver class) of the target database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.gold import GOLD_TABLES
from ledgerlake.plans.store import Store

INSERT_BATCH = 500


def write_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                num_partitions: int | None = None, text_columns: Mapping[str, str] | None = None) -> None:
    """Replace ``table`` with ``df`` in batched inserts. ``num_partitions``
    caps concurrent connections; ``text_columns`` maps columns to the SQL
    types the table should declare (such as a JSON column stored as text)."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = (out.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("batchsize", INSERT_BATCH).option("truncate", "false"))
    if text_columns:
        writer = writer.option("createTableColumnTypes",
                               ", ".join(f"{c} {t}" for c, t in text_columns.items()))
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()


def export_gold(store: Store, url: str, properties: Mapping[str, str], schema: str = "gold",
                num_partitions: int | None = 8) -> list[str]:
    """Replace every completely written gold table of ``store`` in the
    database as ``<schema>.<table>``; return the tables exported."""
    done = []
    for table in GOLD_TABLES:
        if not store.is_complete("gold", table):
            continue
        df = store.read("gold", table)
        write_table(df, url, f"{schema}.{table}", properties, num_partitions)
        done.append(table)
    return done


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a table, in ``num_partitions`` parallel ranges of a numeric
    ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str, properties: Mapping[str, str]) -> DataFrame:
    """The result of ``query`` run at the source (aggregation pushed down)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in properties.items():
        reader = reader.option(k, v)
    return reader.load()


def customer_value_across_stores(spark: SparkSession, orders_url: str, orders_props: Mapping[str, str],
                                 customers_url: str, customers_props: Mapping[str, str]) -> DataFrame:
    """Customer lifetime value with silver orders in one database and silver
    customers and returns in another: per-order return counts are computed
    at their source, and the join runs in Spark."""
    from ledgerlake.operators.gold import customer_lifetime_value
    orders = read_table(spark, orders_url, "silver.orders", orders_props)
    customers = read_table(spark, customers_url, "silver.customers", customers_props)
    returns = read_query(spark, customers_url, "SELECT order_id FROM silver.returns", customers_props)
    return customer_lifetime_value(customers, orders, returns.select(F.col("order_id")))
