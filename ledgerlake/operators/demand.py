"""Sales forecast per product, tested on the days just gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import decimal_sum

# Each period counts this much of the one after it.
FADE = 0.85
# Periods of average sales that every product is taken to have had besides its
# own, so that one lucky sale does not make a forecast.
PRIOR = 1.0


def product_demand_forecast(orders: DataFrame, latest: DataFrame, days: int = 28) -> DataFrame:
    """Units of each catalog product in the last ``days`` days up to the latest
    order day, what the days before them would have forecast for these, and the
    forecast for the ``days`` days after them.

    A forecast is the fading average of a product's units in past periods of
    ``days`` days, drawn towards the average product. Products of the catalog
    that never sold are forecast from that average alone. Without any dated
    order all figures are 0.
    """
    span = orders.agg(F.max(F.to_date("order_date")).alias("last"), F.min(F.to_date("order_date")).alias("first")).first()
    if span["last"] is None:
        return latest.select("product_id", F.lit(0).cast("long").alias("actual_units"),
                             F.lit(0.0).alias("backtest_units"), F.lit(0.0).alias("forecast_units"))
    ago = F.floor(F.date_diff(F.lit(span["last"]), F.to_date("order_date")) / days)
    units = orders.where("order_date is not null").groupBy("product_id", ago.alias("ago")).agg(F.sum("quantity").alias("units"))
    faded = lambda start: decimal_sum(F.when(F.col("ago") >= start, F.col("units") * F.pow(F.lit(FADE), F.col("ago") - start)))
    sold = latest.select("product_id").join(units, "product_id", "left").groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("ago") == 0, F.col("units"))), F.lit(0)).alias("actual_units"),
        faded(1).alias("before"), faded(0).alias("all"))
    average = sold.agg(decimal_sum("before").alias("before"), decimal_sum("all").alias("all"), F.count("*").alias("n")).first()
    periods = (span["last"] - span["first"]).days // days + 1

    def forecast(name: str, known: int) -> Column:
        weight = sum(FADE ** i for i in range(known))
        if not weight or not average["n"]:
            return F.lit(0.0)
        usual = average[name] / average["n"] / weight
        return F.greatest(F.lit(0.0), (F.col(name) + PRIOR * usual) / (weight + PRIOR))
    return sold.select("product_id", "actual_units", forecast("before", periods - 1).alias("backtest_units"),
                       forecast("all", periods).alias("forecast_units"))
