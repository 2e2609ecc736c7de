"""Monthly calculations over the facts.

Rollups are ``groupBy`` aggregates whose partial aggregation runs before the
shuffle, so a very large customer or carrier is combined map-side; only the
variance summary, whose groups are small, shuffles its lines first. Months
come from the fact's own date, limited to the calendar range, instead of a
join to the date dimension: the fiscal attributes are functions of the date.
Money is summed in decimal and only divided as double at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateledger.config import WarehouseConfig
from crateledger.functions.dates import in_calendar, month_columns
from crateledger.functions.ranking import tasks_for


# Fixed decimal type that allocated amounts are rounded to before summing.
ALLOCATION_DECIMAL = "decimal(30,10)"


def _ratio(num, den):
    """num / den as double; NULL when the denominator is 0 or NULL."""
    num = num.cast("double")
    den = den.cast("double")
    return F.when(den != 0, num / den)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1))).cast("long")


def _monthly(df: DataFrame, date_col: str, cfg: WarehouseConfig) -> DataFrame:
    return df.where(in_calendar(date_col, cfg)).withColumns(month_columns(date_col, cfg))


def freight_summary_monthly(loads: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Freight money and fill per carrier and calendar month.

    Margin % divides total margin by total charge, and picked-up charges count
    in the charge although their margin is NULL. The freight fact holds one
    row per load, so counting rows counts distinct loads.
    """
    base = _monthly(loads.where(F.col("carrier_key") != -1), "load_date", cfg)
    agg = base.groupBy("carrier_key", "year", "month", "fiscal_year", "fiscal_period").agg(
        F.count("load_id").cast("long").alias("loads"),
        F.sum("pallets").alias("pallets"),
        F.avg(F.col("pallets").cast("double")).alias("avg_pallets"),
        _count_if(F.col("band") == "Full").alias("full"),
        _count_if(F.col("band") == "Partial").alias("partial"),
        _count_if(F.col("band") == "Underutilized").alias("under"),
        F.sum("charged").alias("charged"),
        F.sum("cost").alias("cost"),
        F.sum("margin").alias("margin"),
        _count_if(F.col("margin") < 0).alias("negative_margin_loads"),
    )
    return agg.select(
        "carrier_key", "year", "month", "fiscal_year", "fiscal_period", "loads", "pallets", "avg_pallets", "full",
        "partial", "under", _ratio(F.col("full") + F.col("partial"), F.col("loads")).alias("good_fill_share"),
        "charged", "cost", "margin", _ratio(F.col("margin"), F.col("charged")).alias("margin_pct"),
        "negative_margin_loads",
    )


def load_utilization_monthly(loads: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Truck fill per carrier and month against the pallet target."""
    base = _monthly(loads.where(F.col("carrier_key") != -1), "load_date", cfg)
    target = F.lit(cfg.truck_pallets).cast("decimal(10,2)")
    short = F.when(F.col("pallets").isNotNull(), F.greatest(target - F.col("pallets"), F.lit(0).cast("decimal(10,2)")))
    fill = F.col("pallets").cast("double") / F.lit(float(cfg.truck_pallets))
    agg = base.groupBy("carrier_key", "year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("loads"),
        _count_if(F.col("band") == "Full").alias("full"),
        _count_if(F.col("band") == "Partial").alias("partial"),
        _count_if(F.col("band") == "Underutilized").alias("under"),
        _count_if(F.col("band") == "UNKNOWN").alias("unknown_band"),
        F.sum("pallets").alias("pallets"),
        F.avg(F.col("pallets").cast("double")).alias("avg_pallets"),
        F.sum(short.cast("decimal(10,2)")).alias("shortfall"),
        F.avg(fill).alias("avg_fill"),
        F.min(fill).alias("min_fill"),
        F.max(fill).alias("max_fill"),
    )
    return agg.select(
        "carrier_key", "year", "month", "loads", "full", "partial", "under", "unknown_band", "pallets", "avg_pallets",
        "shortfall", "avg_fill", "min_fill", "max_fill",
        _ratio(F.col("under"), F.col("loads")).alias("under_rate"),
        _ratio(F.col("full") + F.col("partial"), F.col("loads")).alias("utilization_rate"),
    )


def fob_variance_summary(fact: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Contract variance per customer, product and month.

    Weighted prices divide sums, not means of ratios: actual price over lines
    with an actual price, contract price over matched cases, variance per case
    over cases of lines with a variance.
    """
    used = fact.where((F.col("customer_key") != -1) & (F.col("product_key") != -1)).select(
        "customer_key", "product_key", "commodity_key", "ship_date", "match_tier", "cases", "revenue", "contract_fob", "total_variance")
    # Most groups hold one or two lines, so the lines are dealt by group before they are summed.
    base = _monthly(used, "ship_date", cfg).repartition(tasks_for(fact), "customer_key", "product_key", "year", "month")
    # Only lines with cases have revenue, and so an actual price; variances exist where both prices do.
    matched = F.col("contract_fob").isNotNull()
    zero = F.lit(0).cast("decimal(18,4)")
    agg = base.groupBy("customer_key", "product_key", "year", "month").agg(
        F.max("commodity_key").alias("commodity_key"),
        _count_if(F.col("match_tier") == 1).alias("tier1"),
        _count_if(F.col("match_tier") == 2).alias("tier2"),
        _count_if(F.col("match_tier") == 3).alias("tier3"),
        _count_if(F.col("match_tier") == 4).alias("no_match"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("cases").alias("cases"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(matched, F.col("cases")).otherwise(zero)).alias("matched_cases"),
        F.sum(F.when(F.col("revenue").isNotNull(), F.col("cases"))).alias("_act_cases"),
        F.sum(F.when(matched, F.col("contract_fob") * F.col("cases"))).alias("_contract_value"),
        F.sum(F.when(F.col("total_variance").isNotNull(), F.col("cases"))).alias("_var_cases"),
        F.sum("total_variance").alias("total_variance"),
        _count_if(F.col("total_variance") < 0).alias("negative_lines"),
    )
    return agg.select(
        "customer_key", "product_key", "commodity_key", "year", "month", "tier1", "tier2", "tier3", "no_match",
        "lines", "cases", "revenue", "matched_cases",
        _ratio(F.col("revenue"), F.col("_act_cases")).alias("avg_actual_fob"),
        _ratio(F.col("_contract_value"), F.col("matched_cases")).alias("avg_contract_fob"),
        _ratio(F.col("total_variance"), F.col("_var_cases")).alias("avg_variance_per_case"),
        "total_variance", F.col("total_variance").alias("excess_profit"), "negative_lines",
        F.col("no_match").alias("no_match_lines"),
    )


def freight_allocation(fact: DataFrame, loads: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Each load's margin and charge split among customers by case share.

    A load's total counts all its fact lines, unknown customers included, so
    shares of unknown customers are dropped rather than redistributed. Both
    sides are pre-aggregated per load before the join, so the join sees one
    row per (load, customer, month) rather than one per line.
    """
    totals = fact.groupBy("load_id").agg(F.sum("cases").alias("_load_cases"))
    mine = (
        _monthly(fact.where(F.col("customer_key") != -1), "ship_date", cfg)
        .groupBy("load_id", "customer_key", "year", "month")
        .agg(F.sum("cases").alias("_cases"))
    )
    fl = loads.select("load_id", "margin", "charged")
    joined = mine.join(fl, "load_id", "inner").join(totals, "load_id", "inner")
    share = F.when(F.col("_load_cases") > 0, F.col("_cases").cast("double") / F.col("_load_cases").cast("double"))

    def allocated(amount: str):
        # Each load's part is fixed to a decimal before summing, so the total
        # does not depend on the order rows reach the aggregate.
        part = (F.col(amount).cast("double") * share).cast(ALLOCATION_DECIMAL)
        return F.sum(part).cast("double")

    return joined.groupBy("customer_key", "year", "month").agg(
        allocated("margin").alias("allocated_margin"),
        allocated("charged").alias("allocated_charged"),
    )


def customer_performance_monthly(fact: DataFrame, allocation: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Monthly sales, variance, loads and allocated freight per customer.

    Variance per case here is over all the month's cases, matched or not.
    Combined margin takes one missing part as 0 and is NULL if both are.
    """
    base = _monthly(fact.where(F.col("customer_key") != -1), "ship_date", cfg)
    agg = base.groupBy("customer_key", "year", "month", "fiscal_year", "fiscal_period").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("cases").alias("cases"),
        F.sum("revenue").alias("revenue"),
        F.sum("total_variance").alias("total_variance"),
        F.count_distinct("load_id").cast("long").alias("loads"),
        F.sum("negative_variance").cast("long").alias("negative_lines"),
        F.sum("no_match").cast("long").alias("no_match_lines"),
    )
    joined = agg.join(allocation, ["customer_key", "year", "month"], "left")
    tv = F.col("total_variance").cast("double")
    am = F.col("allocated_margin")
    return joined.select(
        "customer_key", "year", "month", "fiscal_year", "fiscal_period", "lines", "cases", "revenue",
        "total_variance", "loads", _ratio(F.col("total_variance"), F.col("cases")).alias("variance_per_case"),
        "allocated_margin", "allocated_charged",
        _ratio(am, F.col("allocated_charged")).alias("freight_margin_pct"),
        F.when(tv.isNull() & am.isNull(), F.lit(None).cast("double")).otherwise(
            F.coalesce(tv, F.lit(0.0)) + F.coalesce(am, F.lit(0.0))
        ).alias("combined_margin"),
        "negative_lines", "no_match_lines",
    )
