"""Facts: promoted, key-resolved, priced rows at one grain each.

Key lookups are left joins on exact natural keys against dimensions without
their unknown member; a miss resolves to -1. Date keys are computed from the
date, not looked up, so a date outside the calendar keeps a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateledger.functions.dates import date_key
from crateledger.functions.text import flag, norm
from crateledger.operators.dimensions import known
from crateledger.operators.pricing import match_contracts, staged_rules_for_matching

LINE_KEY = ["sales_id", "load_id", "item_id"]


def lookup(df: DataFrame, dim: DataFrame, on: str, dim_col: str, key: str, out: str | None = None,
           extra: list[str] | None = None) -> DataFrame:
    """Resolve ``df[on]`` against ``dim[dim_col]`` to ``dim[key]`` (-1 on a miss).

    Adds ``<out>`` and any ``extra`` dimension columns (NULL on a miss).
    """
    out = out or key
    extra = extra or []
    d = known(dim, key).select(F.col(dim_col).alias("_lk"), F.col(key).alias("_lk_key"), *extra)
    joined = df.join(d, df[on] == d["_lk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_lk_key"), F.lit(-1)).cast("long")).drop("_lk", "_lk_key")


def fact_load_freight(staged_loads: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row per clean, unique load with carrier and date keys."""
    loads = staged_loads.where((F.col("is_clean") == 1) & (F.col("dup_rank") == 1))
    keyed = lookup(loads, carriers, "carrier_id", "carrier_id", "carrier_key")
    return keyed.select(
        "load_id", "carrier_key", date_key("load_date").alias("date_key"), F.lit(-1).cast("int").alias("ship_to_key"),
        "load_date", "charged", "cost", "margin", "margin_pct", "pallets", "fill", "band", "mode", "status",
    )


def fact_load_freight_admit_suspect(staged_loads: DataFrame, carriers: DataFrame) -> DataFrame:
    """The older freight fact that also admits loads with a suspect charge."""
    complete = (
        (F.col("dup_count") == 1) & F.col("load_id").isNotNull() & F.col("carrier_id").isNotNull()
        & F.col("load_date").isNotNull() & F.col("cost").isNotNull() & F.col("pallets").isNotNull()
    )
    keyed = lookup(staged_loads.where(complete), carriers, "carrier_id", "carrier_id", "carrier_key")
    return keyed.select(
        "load_id", "carrier_key", date_key("load_date").alias("date_key"), "charged", "cost", "margin", "pallets",
        "band", "mode", "status", "suspect",
    )


def fact_contract_price(staged_rules: DataFrame, customers: DataFrame, commodities: DataFrame) -> DataFrame:
    """Clean, unique contract rules with dimension keys and not-found flags.

    Staged rules name an HQ, which is looked up against the customer
    dimension's customer IDs; a non-NULL miss is flagged.
    """
    rules = staged_rules.where(F.col("is_clean") == 1)
    keyed = lookup(rules, customers, "hq_id", "customer_id", "customer_key", out="hq_key")
    keyed = lookup(keyed, commodities, "commodity_id", "commodity_id", "commodity_key")
    return keyed.select(
        "rule_key", "hq_id", "commodity_id", "contract_fob",
        F.lit(-1).cast("long").alias("customer_key"), "hq_key", F.lit(-1).cast("long").alias("product_key"),
        "commodity_key",
        flag(F.col("hq_id").isNotNull() & (F.col("hq_key") == -1)).alias("f_hq_not_in_dim"),
        flag(F.col("commodity_id").isNotNull() & (F.col("commodity_key") == -1)).alias("f_commodity_not_in_dim"),
    )


def promote_sales_lines(staged_lines: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Clean, unique lines that are not non-produce items.

    The exclusion is an anti join on the normalised item ID, so a line is
    never repeated however many product rows match.
    """
    excluded = staged_products.where(F.col("non_produce") == 1).select(norm("item_id").alias("_ex")).distinct()
    lines = staged_lines.where(F.col("is_clean") == 1).withColumn("_id", norm("item_id"))
    kept = lines.join(excluded, lines["_id"] == excluded["_ex"], "left_anti")
    return kept.select("sales_id", "load_id", "item_id", "ship_to", "ship_date", "cases", "fob_price", "revenue")


def resolve_line_keys(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer, product and commodity keys plus the HQ and commodity text
    that contract matching compares."""
    keyed = lookup(lines, customers, "ship_to", "customer_id", "customer_key", extra=["hq_id"])
    keyed = lookup(
        keyed, products, "item_id", "item_id", "product_key",
        extra=[F.col("commodity_id_source").alias("commodity_id"), F.col("commodity_key").alias("_ckey")],
    )
    return keyed.withColumn("commodity_key", F.coalesce("_ckey", F.lit(-1)).cast("long")).drop("_ckey")


def price_variance(lines: DataFrame) -> DataFrame:
    """Actual price per case and variance against the contract price.

    Variance is revenue - contract price x cases in exact decimal, so a line
    sold exactly at contract is 0 and never flagged negative.
    """
    cases = F.col("cases")
    variance = F.when(F.col("contract_fob").isNotNull(), F.col("revenue") - F.col("contract_fob") * cases)
    return lines.withColumns({
        "actual_fob": F.try_divide(F.col("revenue").cast("double"), F.when(cases != 0, cases.cast("double"))),
        "total_variance": variance,
    }).withColumns({
        "excess_profit": F.col("total_variance"),
        "variance_per_case": F.try_divide(F.col("total_variance").cast("double"), F.when(cases != 0, cases.cast("double"))),
        "negative_variance": flag(F.col("total_variance") < 0),
    })


def sales_fact_wide(promoted: DataFrame, customers: DataFrame, products: DataFrame, staged_rules: DataFrame) -> DataFrame:
    """Promoted lines with keys, the matched contract and variance measures.

    Carries the text columns (ship_to, hq_id, commodity_id) that downstream
    jobs need alongside the fact's own columns.
    """
    keyed = resolve_line_keys(promoted, customers, products)
    matched = match_contracts(keyed, staged_rules_for_matching(staged_rules))
    return price_variance(matched).withColumns({
        "date_key": date_key("ship_date"),
        "ship_to_key": F.lit(-1).cast("int"),
    })


SALES_FACT_COLUMNS = [
    "sales_id", "load_id", "item_id", "customer_key", "product_key", "commodity_key", "ship_to_key", "date_key",
    "ship_date", "cases", "revenue", "actual_fob", "contract_fob", "match_tier", "match_label", "total_variance",
    "excess_profit", "variance_per_case", "negative_variance", "no_match",
]


def fact_sales_order_line(wide: DataFrame) -> DataFrame:
    return wide.select(*SALES_FACT_COLUMNS)


def facts_with_ship_to(wide: DataFrame, ship_tos: DataFrame) -> DataFrame:
    """The sales fact with a real ship-to key from the ship-to dimension."""
    keyed = lookup(wide.drop("ship_to_key"), ship_tos, "ship_to", "ship_to_id", "ship_to_key")
    return keyed.select(
        "sales_id", "load_id", "item_id", "ship_to_key",
        flag(F.col("ship_to").isNotNull() & (F.col("ship_to_key") == -1)).alias("not_in_dim"),
        "total_variance",
    )
