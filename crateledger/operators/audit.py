"""Reconciliation checks and data audits across the layers.

Each audit is a handful of aggregates unioned into one small result; no audit
collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crateledger.config import WarehouseConfig
from crateledger.functions.dates import in_calendar
from crateledger.functions.text import norm
from crateledger.operators.dimensions import known
from crateledger.operators.exceptions import impact_band


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def _check(name: str, left: DataFrame, right: DataFrame, rule: str = "equal") -> DataFrame:
    """One check row from two one-row frames holding ``input`` and ``output``."""
    both = left.unionByName(right, allowMissingColumns=True)
    if "_diff" not in both.columns:
        both = both.withColumn("_diff", F.lit(None).cast("double"))
    j = both.agg(F.max("input_count").alias("input_count"), F.max("output_count").alias("output_count"),
                 F.max("_diff").alias("_diff"))
    if rule == "positive":
        status = F.when(F.col("output_count") > 0, "PASS").otherwise("INVESTIGATE")
    elif rule == "tolerance":
        status = F.when(F.abs(F.col("_diff")) < 0.01, "PASS").otherwise("INVESTIGATE")
    else:
        status = F.when(F.col("input_count") == F.col("output_count"), "PASS").otherwise("INVESTIGATE")
    return j.select(F.lit(name).alias("check_name"), F.col("input_count").cast("long"),
                    F.col("output_count").cast("long"), status.alias("status"))


def reconciliation_checks(raw_sales, staged_sales, raw_loads, staged_loads, promoted, fact_sales, fact_loads,
                          dims: list[tuple[DataFrame, str]], summary, log,
                          loads_like_fact: bool = False) -> DataFrame:
    """The eight cross-layer checks, each PASS or INVESTIGATE.

    The load count check still admits suspect loads on the staged side, so a
    rank-1 suspect load turns it to INVESTIGATE; that is reported, not fixed.
    """
    def n(df, col):
        return _count(df, col)

    admitted = staged_loads.where(
        (F.col("dup_rank") == 1) & F.col("load_id").isNotNull() & F.col("carrier_id").isNotNull()
        & F.col("load_date").isNotNull() & F.col("cost").isNotNull() & F.col("pallets").isNotNull()
    )
    if loads_like_fact:
        admitted = admitted.where((F.col("suspect") == 0) & (F.col("dup_count") == 1))
    members = _union([d.where(F.col(k) == -1).agg(F.least(F.count(F.lit(1)), F.lit(1)).alias("_m")) for d, k in dims])
    unknown = members.agg(F.sum("_m").cast("long").alias("output_count"))
    fact_rev = fact_sales.agg(F.sum("revenue").alias("_fr"))
    sum_rev = summary.agg(F.sum("revenue").alias("_sr"))
    revenue = fact_rev.unionByName(sum_rev, allowMissingColumns=True).agg(
        F.max("_fr").alias("_fr"), F.max("_sr").alias("_sr"))
    revenue = revenue.select(
        F.round(F.col("_fr"), 0).cast("long").alias("input_count"),
        F.round(F.col("_sr"), 0).cast("long").alias("output_count"),
        (F.coalesce("_fr", F.lit(0)) - F.coalesce("_sr", F.lit(0))).cast("double").alias("_diff"),
    )
    excess_ok = fact_sales.where(
        F.col("excess_profit").eqNullSafe(F.col("total_variance"))
    )
    spark = fact_sales.sparkSession
    seven = spark.range(1).select(F.lit(len(dims)).cast("long").alias("input_count"))
    one = spark.range(1).select(F.lit(1).cast("long").alias("input_count"))
    rows = [
        _check("RAW_TO_STG_SALES", n(raw_sales, "input_count"), n(staged_sales, "output_count")),
        _check("RAW_TO_STG_LOADS", n(raw_loads, "input_count"), n(staged_loads, "output_count")),
        _check("STG_TO_FACT_SALES", n(promoted, "input_count"), n(fact_sales, "output_count")),
        _check("STG_TO_FACT_LOADS", n(admitted, "input_count"), n(fact_loads, "output_count")),
        _check("UNKNOWN_MEMBERS", seven, unknown),
        _check("REVENUE_TIE_OUT", revenue.select("input_count", "_diff"), revenue.select("output_count"), "tolerance"),
        _check("EXCEPTIONS_PRESENT", one, n(log, "output_count"), "positive"),
        _check("EXCESS_EQUALS_VARIANCE", n(fact_sales, "input_count"), n(excess_ok, "output_count")),
    ]
    return _union(rows)


def table_row_counts(tables: dict[str, DataFrame], dim_keys: dict[str, str]) -> DataFrame:
    """Rows per table, and the smallest surrogate key of each dimension."""
    rows = []
    for name, df in tables.items():
        key = dim_keys.get(name)
        min_key = F.min(F.col(key)).cast("long") if key else F.lit(None).cast("long")
        rows.append(df.agg(F.count(F.lit(1)).cast("long").alias("row_count"), min_key.alias("min_key")).select(
            F.lit(name).alias("table_name"), "row_count", "min_key"))
    return _union(rows)


def quality_profile(staged: dict[str, DataFrame]) -> DataFrame:
    """Per staged table: rows carrying each flag, and clean, dirty and total
    counts. One aggregate pass per table, unpivoted to rows."""
    out = []
    for name, df in staged.items():
        flags = [c for c in df.columns if c.startswith("f_") or c == "suspect"]
        agg = df.agg(
            *[F.sum(F.col(f)).cast("long").alias(f) for f in flags],
            F.count(F.when(F.col("is_clean") == 1, 1)).cast("long").alias("CLEAN"),
            F.count(F.when(F.col("is_clean") == 0, 1)).cast("long").alias("DIRTY"),
            F.count(F.lit(1)).cast("long").alias("TOTAL"),
        )
        cols = flags + ["CLEAN", "DIRTY", "TOTAL"]
        long = agg.unpivot([], cols, "measure", "rows").select(
            F.lit(name).alias("staged_table"), "measure", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
        out.append(long)
    return _union(out)


def orphan_keys(staged_sales, staged_products, customers, products, commodities, cfg: WarehouseConfig) -> DataFrame:
    """Values used by transactions that have no dimension row, with counts."""
    def orphans(kind, df, col, dim, dim_col, dim_key):
        used = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).cast("long").alias("lines"))
        ids = known(dim, dim_key).select(F.col(dim_col).alias("_id"))
        return used.join(ids, used["value"] == ids["_id"], "left_anti").select(F.lit(kind).alias("kind"), "value", "lines")

    dates = staged_sales.where(F.col("ship_date").isNotNull() & ~in_calendar("ship_date", cfg)).groupBy(
        F.date_format("ship_date", "yyyy-MM-dd").alias("value")).agg(F.count(F.lit(1)).cast("long").alias("lines"))
    return _union([
        orphans("CUSTOMER", staged_sales, "ship_to", customers, "customer_id", "customer_key"),
        orphans("ITEM", staged_sales, "item_id", products, "item_id", "product_key"),
        orphans("COMMODITY", staged_products, "commodity_id", commodities, "commodity_id", "commodity_key"),
        dates.select(F.lit("DATE").alias("kind"), "value", "lines"),
    ])


def grain_violations(keyed: dict[str, "object"]) -> DataFrame:
    """Natural keys occurring more than once; a NULL key counts as ``NULL``.

    ``keyed`` maps a table name to (DataFrame, key column expression).
    """
    out = []
    for name, (df, key) in keyed.items():
        k = F.coalesce(key.cast("string"), F.lit("NULL"))
        out.append(df.groupBy(k.alias("key_value")).agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
                   .where(F.col("occurrences") > 1).select(F.lit(name).alias("table_name"), "key_value", "occurrences"))
    return _union(out)


def measure_tie_outs(fact_sales, summary, fact_loads, freight, allocation) -> DataFrame:
    """Totals compared across layers: variance, freight margin, allocation."""
    def pair(name, left, lcol, right, rcol):
        l = left.agg(F.sum(lcol).cast("double").alias("left_total"))
        r = right.agg(F.sum(rcol).cast("double").alias("right_total"))
        both = l.unionByName(r, allowMissingColumns=True).agg(F.max("left_total").alias("left_total"),
                                                               F.max("right_total").alias("right_total"))
        return both.select(F.lit(name).alias("check_name"), "left_total", "right_total",
                           (F.col("left_total") - F.col("right_total")).alias("difference"))

    return _union([
        pair("VARIANCE", fact_sales, "total_variance", summary, "total_variance"),
        pair("FREIGHT_MARGIN", fact_loads, "margin", freight, "margin"),
        pair("ALLOCATION", allocation, "allocated_margin", fact_loads, "margin"),
    ])


def distribution_audit(fact_sales, staged_loads, customers, staged_products, commodities, dates,
                       staged_contracts) -> DataFrame:
    """Row counts by the main categories of each layer, with shares."""
    def by(audit, df, value):
        return df.groupBy(F.coalesce(value.cast("string"), F.lit("NULL")).alias("value")).agg(
            F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(audit).alias("audit"), "value", "rows")

    def mapped(c):
        return F.when(F.col(c).isNotNull(), "MAPPED").otherwise("UNMAPPED")

    counts = _union([
        by("MATCH_TIER", fact_sales, F.col("match_label")),
        by("LOAD_MODE", staged_loads, F.col("mode")),
        by("FREIGHT_STATUS", staged_loads, F.col("status")),
        by("CUSTOMER_STATUS", known(customers, "customer_key"), F.col("status_code")),
        by("UOM", staged_products, norm("unit_of_measure")),
        by("COMMODITY_GROUP", known(commodities, "commodity_key"), F.col("commodity_group")),
        by("FISCAL_QUARTER", dates.where(F.col("date_key") != -1), F.col("fiscal_quarter")),
        by("CONTRACT_HQ_MAPPING", staged_contracts, mapped("hq_id")),
        by("CONTRACT_COMMODITY_MAPPING", staged_contracts, mapped("commodity_id")),
    ])
    # The counted table has one row per (audit, value), so this window is small.
    total = F.sum("rows").over(Window.partitionBy("audit"))
    return counts.withColumn("share", F.col("rows").cast("double") / total.cast("double"))


def exception_audit(log: DataFrame, mcp: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Exceptions by type, severity and impact band, plus contract customers
    with unmatched lines."""
    imp = F.coalesce("impact", F.lit(0).cast("decimal(38,10)"))
    band = (
        F.when(F.col("exception_type") == "NEGATIVE_FOB_VARIANCE", impact_band(F.col("impact"), cfg.variance_bands))
        .when(F.col("exception_type") == "NEGATIVE_FREIGHT_MARGIN", impact_band(F.col("impact"), cfg.freight_bands))
        .otherwise("NONE")
    )
    bands = log.groupBy("exception_type", "severity", band.alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("exceptions"), F.sum(imp).cast("decimal(38,10)").alias("impact")
    ).select(F.lit("BAND").alias("row_kind"), "exception_type", "severity", "band",
             F.lit(None).cast("string").alias("subject"), "exceptions", "impact")
    custs = mcp.groupBy("customer_id").agg(F.count(F.lit(1)).cast("long").alias("exceptions")).select(
        F.lit("CUSTOMER").alias("row_kind"), F.lit("MISSING_CONTRACT_PRICING").alias("exception_type"),
        F.lit("HIGH").alias("severity"), F.lit("NONE").alias("band"), F.col("customer_id").alias("subject"),
        "exceptions", F.lit(0).cast("decimal(38,10)").alias("impact"))
    return bands.unionByName(custs)
