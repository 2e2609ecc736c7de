"""Reports for management, pricing, freight and triage.

Reports read the monthly calculations and the exception log, which are
already aggregated, and add attributes, tiers and ranks. Ranks use
:func:`rank_split`, which spreads large groups over many tasks instead of
ordering each in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


from crateledger.config import WarehouseConfig
from crateledger.functions.ranking import rank_split, tasks_for
from crateledger.functions.text import norm
from crateledger.operators.dimensions import known

# Customer statuses a scorecard row may carry.
SCORECARD_STATUSES = ["CONTRACT", "COMMIT", "OPENMARKET"]


def _ratio(num, den):
    return F.when(den.cast("double") != 0, num.cast("double") / den.cast("double"))


def rpt_executive_summary(perf: DataFrame, freight: DataFrame, util: DataFrame) -> DataFrame:
    """One management row per month with sales, with change on the prior row.

    The prior row is the previous month that has sales, so gaps are skipped.
    The months are bounded by the calendar, so ordering them in one window
    partition is cheap.
    """
    sales = perf.groupBy("year", "month").agg(
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("total_variance").cast("double").alias("total_variance"),
        F.count(F.lit(1)).cast("long").alias("active_customers"),
        F.sum("negative_lines").cast("long").alias("negative_lines"),
        F.sum("no_match_lines").cast("long").alias("no_match_lines"),
    )
    money = freight.groupBy("year", "month").agg(
        F.sum("charged").cast("double").alias("charged"),
        F.sum("cost").cast("double").alias("cost"),
        F.sum("margin").cast("double").alias("freight_margin"),
        F.sum("negative_margin_loads").cast("long").alias("negative_margin_loads"),
    )
    fill = util.groupBy("year", "month").agg(
        F.avg("avg_fill").alias("avg_fill"),
        _ratio(F.sum("under"), F.sum("loads")).alias("under_rate"),
    )
    joined = sales.join(money, ["year", "month"], "left").join(fill, ["year", "month"], "left")
    w = Window.orderBy("year", "month")
    joined = joined.withColumns({
        "freight_margin_pct": _ratio(F.col("freight_margin"), F.col("charged")),
        "combined_margin": F.coalesce("total_variance", F.lit(0.0)) + F.coalesce("freight_margin", F.lit(0.0)),
        "prior_revenue": F.lag("revenue").over(w),
        "prior_variance": F.lag("total_variance").over(w),
        "prior_freight_margin": F.lag("freight_margin").over(w),
    })

    def change(cur, prior):
        return F.when(F.col(prior).isNotNull() & (F.col(prior) != 0), (F.col(cur) - F.col(prior)) / F.abs(F.col(prior)))

    return joined.select(
        "year", "month", "revenue", "total_variance", "active_customers", "charged", "cost", "freight_margin",
        "freight_margin_pct", "negative_margin_loads", "avg_fill", "under_rate", "combined_margin", "negative_lines",
        "no_match_lines", "prior_revenue", "prior_variance", "prior_freight_margin",
        change("revenue", "prior_revenue").alias("revenue_change"),
        change("total_variance", "prior_variance").alias("variance_change"),
    )


def rpt_fob_variance_detail(summary: DataFrame, customers: DataFrame, products: DataFrame,
                            commodities: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """The variance summary with attributes and worst-first ranks.

    Ranks order total variance ascending with NULL as 0, ties sharing a rank,
    within the month and within the customer.
    """
    # Rows are ranked before their attributes are joined, so that only keys and amounts are shuffled.
    rows = summary.select("customer_key", "product_key", "commodity_key", "year", "month", "total_variance",
                          F.coalesce("total_variance", F.lit(0).cast("decimal(38,10)")).alias("_tv"))
    ranked = rows
    for keys, out in ((["year", "month"], "month_rank"), (["customer_key"], "customer_rank")):
        ranked = rank_split(ranked, keys, [F.col("_tv").asc()], ["_tv"], out, cfg.range_partitions, cfg.hot_group_rows, rows)
    c = known(customers, "customer_key").select(
        F.col("customer_key").alias("_ck"), "customer_id", "customer_name", "hq_id", "status_code")
    p = known(products, "product_key").select(
        F.col("product_key").alias("_pk"), "item_id", "item_description")
    m = commodities.select(F.col("commodity_key").alias("_mk"), "commodity_id", "commodity_group")
    return (
        ranked.join(c, F.col("customer_key") == F.col("_ck"), "left")
        .join(p, F.col("product_key") == F.col("_pk"), "left")
        .join(m, F.col("commodity_key") == F.col("_mk"), "left")
        .select("customer_key", "product_key", "year", "month", "customer_id", "customer_name", "hq_id",
                "status_code", "item_id", "item_description", "commodity_id", "commodity_group", "total_variance",
                "month_rank", "customer_rank")
    )


def freight_tier(margin_pct, utilization, cfg: WarehouseConfig):
    return (
        F.when(margin_pct < 0, "Negative")
        .when((margin_pct >= cfg.strong_margin) & (utilization >= cfg.strong_utilization), "Strong")
        .when((margin_pct >= cfg.adequate_margin) & (utilization >= cfg.adequate_utilization), "Adequate")
        .otherwise("At_Risk")
    )


def rpt_freight_performance(freight: DataFrame, util: DataFrame, carriers: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Carrier-months rated Negative, Strong, Adequate or At_Risk."""
    u = util.select("carrier_key", "year", "month", "utilization_rate")
    cr = carriers.select(F.col("carrier_key").alias("_kk"), "carrier_id")
    joined = freight.join(u, ["carrier_key", "year", "month"], "left").join(cr, F.col("carrier_key") == F.col("_kk"), "left")
    return joined.select(
        "carrier_key", "carrier_id", "year", "month", "margin_pct", "utilization_rate",
        freight_tier(F.col("margin_pct"), F.col("utilization_rate"), cfg).alias("tier"),
    )


def rpt_exception_summary(log: DataFrame) -> DataFrame:
    """Counts and impact per type, severity, owner and status, HIGH first."""
    imp = F.coalesce("impact", F.lit(0).cast("decimal(38,10)"))
    agg = log.groupBy("exception_type", "severity", "owner", "status").agg(
        F.count(F.lit(1)).cast("long").alias("exceptions"),
        F.sum(imp).cast("decimal(38,10)").alias("total_impact"),
        F.min(imp).alias("min_impact"),
        F.max(imp).alias("max_impact"),
        F.count("impact").cast("long").alias("with_impact"),
        (F.count(F.lit(1)) - F.count("impact")).cast("long").alias("without_impact"),
    )
    sev = F.when(F.col("severity") == "HIGH", 1).when(F.col("severity") == "MEDIUM", 2).otherwise(3)
    return agg.orderBy(sev.asc(), F.col("exceptions").desc())


def rpt_exception_open(log: DataFrame) -> DataFrame:
    """Open, high-severity exceptions, most negative impact first.

    Each task sorts a range of limited length, so it needs no more memory for a
    longer log. Rows equal in all three may come in any
    order, so a number spreads them over several ranges.
    """
    opened = log.where((F.col("status") == "OPEN") & (F.col("severity") == "HIGH")).select(
        "exception_id", "exception_type", "owner", "primary_id", "secondary_id", "impact",
        (F.monotonically_increasing_id() % 1024).cast("short").alias("_spread"))
    order = [F.coalesce("impact", F.lit(0).cast("decimal(38,10)")).asc(), F.col("exception_type").asc_nulls_last(),
             F.col("primary_id").asc_nulls_last(), F.col("_spread").asc()]
    return opened.repartitionByRange(tasks_for(log), *order).sortWithinPartitions(*order).drop("_spread")


def rpt_customer_scorecard(perf: DataFrame, log: DataFrame, customers: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """All-time and recent performance per customer with health and ranks.

    The recent window is anchored on the latest month of any customer and
    covers ``year*100+month >= anchor - 2``, so a January anchor covers one
    month. The anchor is a scalar subquery, evaluated once.
    """
    if cfg.recent_by_month_index:
        ym = F.col("year") * 12 + F.col("month") - 1
    else:
        ym = F.col("year") * 100 + F.col("month")
    anchor = perf.agg(F.max(ym)).scalar()
    recent = ym >= anchor - 2
    c = known(customers, "customer_key").where(F.col("status_code").isin(SCORECARD_STATUSES)).select(
        F.col("customer_key").alias("_ck"), "customer_id", "status_code")
    agg = perf.groupBy("customer_key").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("total_variance").alias("total_variance"),
        F.sum("cases").cast("decimal(28,4)").alias("cases"),
        F.sum("negative_lines").cast("long").alias("negative_lines"),
        F.sum("no_match_lines").cast("long").alias("no_match_lines"),
        F.sum(F.col("allocated_margin").cast("decimal(30,10)")).cast("double").alias("allocated_margin"),
        F.count(F.lit(1)).cast("long").alias("active_months"),
        F.sum(F.when(recent, F.col("revenue"))).alias("recent_revenue"),
        F.sum(F.when(recent, F.col("total_variance"))).alias("recent_variance"),
        F.sum(F.when(recent, F.col("cases"))).cast("decimal(28,4)").alias("recent_cases"),
        F.sum(F.when(recent, F.col("negative_lines"))).cast("long").alias("recent_negative"),
        F.sum(F.when(recent, F.col("no_match_lines"))).cast("long").alias("recent_no_match"),
    )
    opened = log.where(F.col("status") == "OPEN").where(F.col("secondary_id").isNotNull()).groupBy(
        F.col("secondary_id").alias("_sid")).agg(F.count(F.lit(1)).cast("long").alias("_open"))
    rows = agg.join(c, F.col("customer_key") == F.col("_ck"), "inner").withColumn(
        "_tv", F.coalesce("total_variance", F.lit(0).cast("decimal(38,10)")))
    # Ranks read their rows several times, so exceptions are joined after them.
    ranked = rows
    for col, order, out in (("revenue", F.col("revenue").desc_nulls_last(), "revenue_rank"),
                            ("_tv", F.col("_tv").asc(), "variance_rank")):
        ranked = rank_split(ranked, [], [order], [col], out, cfg.range_partitions, cfg.hot_group_rows, rows)
    tv, nm = F.col("total_variance"), F.col("no_match_lines")
    return ranked.join(opened, F.col("customer_id") == F.col("_sid"), "left").select(
        "customer_key", "customer_id", "status_code", "revenue", "total_variance", "cases", "negative_lines",
        "no_match_lines", "allocated_margin", "active_months",
        _ratio(F.col("revenue"), F.col("active_months")).alias("avg_monthly_revenue"),
        "recent_revenue", "recent_variance", "recent_cases", "recent_negative", "recent_no_match",
        F.coalesce("_open", F.lit(0)).cast("long").alias("open_exceptions"),
        F.when((tv < 0) & (nm > 0), "Critical").when((tv < 0) | (nm > 0), "At_Risk").otherwise("Healthy").alias("health"),
        "revenue_rank", "variance_rank",
    )


def ship_to_lines(wide: DataFrame) -> DataFrame:
    """Fact lines with their account normalised: upper-cased, trimmed."""
    return wide.withColumn("ship_to_norm", norm("ship_to"))


def _fill_profile(pairs: DataFrame, loads: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Per account, profile of the distinct fact loads carrying its lines.

    ``pairs`` holds (ship_to_norm, load_id, cases) already summed per pair.
    """
    fl = loads.select("load_id", "pallets", "band", "cost")
    on_loads = pairs.join(fl, "load_id", "inner")
    prof = on_loads.groupBy("ship_to_norm").agg(
        F.count(F.lit(1)).cast("long").alias("loads"),
        F.avg(F.col("pallets").cast("double")).alias("avg_pallets"),
        F.min("pallets").alias("min_pallets"),
        F.max("pallets").alias("max_pallets"),
        F.count(F.when(F.col("band") == "Full", 1)).cast("long").alias("full"),
        F.count(F.when(F.col("band") == "Partial", 1)).cast("long").alias("partial"),
        F.count(F.when(F.col("band") == "Underutilized", 1)).cast("long").alias("under"),
        F.sum("cost").alias("_cost"),
        F.sum("_cases").alias("_acct_cases"),
    )
    pct = F.round(F.col("full").cast("decimal(20,0)") * 100 / F.col("loads").cast("decimal(20,0)"), 1).cast("double")
    return prof.withColumn("pct_full", F.when(F.col("loads") > 0, pct))


def _account_load_pairs(wide: DataFrame) -> DataFrame:
    return ship_to_lines(wide).where(F.col("ship_to_norm").isNotNull()).groupBy("ship_to_norm", "load_id").agg(
        F.sum("cases").alias("_cases"))


def ship_to_fill_profile(wide: DataFrame, loads: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Truck fill per delivery account over the fact loads carrying its lines.

    Lines are first summed per (account, load), a partial aggregation, so a
    very large account is reduced map-side before the join to the loads.
    """
    prof = _fill_profile(_account_load_pairs(wide), loads, cfg)
    return prof.select(
        "ship_to_norm", "loads", "avg_pallets", "min_pallets", "max_pallets", "full", "partial", "under", "pct_full",
        _ratio(F.col("_cost"), F.col("_acct_cases")).alias("cost_per_case"),
    )


def rpt_load_efficiency_by_ship_to(wide: DataFrame, loads: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Contract-matched lines with their share of load cost and their
    account's load profile; denominators include unmatched lines."""
    lines = ship_to_lines(wide)
    totals = wide.groupBy("load_id").agg(F.sum("cases").alias("_load_cases"))
    cost = loads.select(F.col("load_id").alias("_lid"), F.col("cost").alias("_load_cost"))
    # One row per account: broadcast after the size check, so the lines are
    # not shuffled by account (the largest account holds a large share).
    prof = _fill_profile(_account_load_pairs(wide), loads, cfg).drop("_cost", "_acct_cases")
    matched = lines.where((F.col("match_tier") < 4) & F.col("ship_to_norm").isNotNull())
    j = (
        matched.join(totals, "load_id", "left")
        .join(cost, F.col("load_id") == F.col("_lid"), "left")
        .join(prof, "ship_to_norm", "left")
    )
    has = F.col("_load_cost").isNotNull() & (F.col("_load_cases") > 0)
    lc, cs = F.col("_load_cost").cast("double"), F.col("_load_cases").cast("double")
    return j.select(
        "sales_id", "load_id", "item_id", "ship_to_norm", "cases",
        F.when(has, lc * F.col("cases").cast("double") / cs).alias("cost_share"),
        F.when(has, lc / cs).alias("cost_per_case"),
        "loads", "avg_pallets", "min_pallets", "max_pallets", "full", "partial", "under", "pct_full",
    )
