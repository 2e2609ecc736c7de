"""Business rules stated for the warehouse that label and rate fact rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


from crateledger.config import WarehouseConfig
from crateledger.functions.dates import in_calendar
from crateledger.functions.text import flag
from crateledger.operators.dimensions import known

# On-target share thresholds of the performance rating, highest first.
RATING_BANDS = ((0.9, "Excellent"), (0.7, "Good"), (0.5, "Fair"))


def outcome_labels(fact: DataFrame, loads: DataFrame) -> DataFrame:
    """Contract outcome of each fact line and whether its load lost freight."""
    lost = loads.where(F.col("margin") < 0).select(F.col("load_id").alias("_lost"))
    tv = F.col("total_variance")
    out = fact.join(lost, fact["load_id"] == lost["_lost"], "left")
    return out.select(
        "sales_id", "load_id", "item_id",
        F.when(tv > 0, "Favorable").when(tv == 0, "At Contract").when(tv < 0, "Unfavorable")
        .otherwise("No Contract Match").alias("outcome"),
        flag(F.col("_lost").isNotNull()).alias("freight_loss"),
    )


def contract_match_rate(fact: DataFrame, customers: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Per month, the share of CONTRACT customers' lines given a price."""
    contract = known(customers, "customer_key").where(F.col("status_code") == "CONTRACT").select(
        F.col("customer_key").alias("_ck"))
    lines = fact.where(in_calendar("ship_date", cfg)).join(contract, F.col("customer_key") == F.col("_ck"), "left_semi")
    agg = lines.groupBy(F.year("ship_date").cast("int").alias("year"), F.month("ship_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("eligible"),
        F.count(F.when(F.col("match_tier") < 4, 1)).cast("long").alias("matched"),
    )
    return agg.withColumn("match_rate", F.col("matched").cast("double") / F.col("eligible").cast("double"))


def default_on_target(fact_cols=None) -> Column:
    """A priced line is on target when it sold at or above its contract price."""
    return F.col("total_variance") >= 0


def performance_rating(fact: DataFrame, by: list[str], on_target: Column | None = None) -> DataFrame:
    """Rate groups (customers, loads, ...) by their on-target share of lines.

    The share is over lines with a contract price; a group without any is
    ``No Contract``. ``on_target`` is the row-level test, by default selling
    at or above contract.
    """
    test = on_target if on_target is not None else default_on_target()
    agg = fact.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count(F.when(F.col("contract_fob").isNotNull(), 1)).cast("long").alias("priced_lines"),
        F.count(F.when(F.col("contract_fob").isNotNull() & test, 1)).cast("long").alias("on_target_lines"),
    )
    share = F.when(F.col("priced_lines") > 0, F.col("on_target_lines").cast("double") / F.col("priced_lines").cast("double"))
    rating = F.when(F.col("priced_lines") == 0, "No Contract")
    for bound, label in RATING_BANDS:
        rating = rating.when(F.col("on_target_share") >= bound, label)
    return agg.withColumn("on_target_share", share).withColumn("rating", rating.otherwise("Below Target"))


def period_flags(fact: DataFrame, cfg: WarehouseConfig, report_date: dt.date | None = None) -> DataFrame:
    """Year-to-date, last-4-weeks and last-8-weeks flags against a report date.

    Without a report date, the latest calendar ship date of the fact is used,
    evaluated once as a scalar subquery.
    """
    if report_date is None:
        rd = fact.where(in_calendar("ship_date", cfg)).agg(F.max("ship_date")).scalar()
    else:
        rd = F.lit(report_date)
    d = F.col("ship_date")
    def within(days):
        return d.between(F.date_sub(rd, days), rd)

    return fact.select(
        "sales_id", "load_id", "item_id", rd.alias("report_date"),
        flag(d.between(F.trunc(rd, "year"), rd)).alias("is_ytd"),
        flag(within(28)).alias("is_4w"),
        flag(within(56)).alias("is_8w"),
    )
