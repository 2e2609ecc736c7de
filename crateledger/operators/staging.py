"""Staging: parse, derive, rank duplicates and flag quality problems.

Staging drops nothing. Every row gets 0/1 ``f_*`` flags, its duplicate rank
and group size, and ``is_clean``; later layers choose which rows to promote.
Duplicate ranks come from :func:`rank_duplicates`, which spreads a key with
very many copies over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateledger.config import WarehouseConfig
from crateledger.functions.dates import parse_date
from crateledger.functions.ranking import rank_duplicates
from crateledger.functions.text import blank, flag, key_text, norm

# Program statuses a sales line may carry, after upper-casing and trimming.
SALES_STATUSES = ["CONTRACT", "COMMIT", "OPEN MARKET"]
# Statuses a customer account may carry, after upper-casing and trimming.
CUSTOMER_STATUSES = ["CONTRACT", "OPENMARKET", "COMMIT"]
# Units of measure the product master expects.
PRODUCT_UOMS = ["CASE", "LB", "EACH", "BOX", "PALLET"]
# The check-out text of the current sales export, and its shape.
CHECK_OUT_FORMAT = "M/d/yyyy H:mm"
CHECK_OUT_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
# Load ship dates arrive in either form.
LOAD_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd")
LOAD_DATE_SHAPE = r"^[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}$"


def _asc(cols: list[str]) -> list[Column]:
    return [F.col(x).asc_nulls_last() for x in cols]


def _ranked(df, keys, order, cfg: WarehouseConfig | None):
    hot, parts = (cfg.hot_group_rows, cfg.range_partitions) if cfg else (None, None)
    return rank_duplicates(df, keys, order, hot_rows=hot, partitions=parts)


def with_date_and_revenue(raw: DataFrame) -> DataFrame:
    """Raw sales lines with ``ship_date``, ``cases``, ``fob_price`` and ``revenue``.

    Ship date is the check-out text read as ``M/d/yyyy H:mm``. Revenue is
    price x cases in exact decimal when both are present and cases > 0.
    """
    return raw.withColumns({
        "ship_date": parse_date("check_out", CHECK_OUT_FORMAT, shape=CHECK_OUT_SHAPE),
        "cases": F.col("qty"),
        "fob_price": F.col("fob_post_adj"),
    }).withColumn(
        "revenue",
        F.when(
            F.col("fob_price").isNotNull() & F.col("cases").isNotNull() & (F.col("cases") > 0),
            F.col("fob_price") * F.col("cases"),
        ),
    )


def stage_order_lines(raw: DataFrame, cfg: WarehouseConfig | None = None) -> DataFrame:
    """Staged sales lines, one per raw line.

    Copies of a (sales_id, load_id, item_id) key are ranked with complete rows
    first; a duplicated key makes every copy unclean.
    """
    complete = F.col("cases").isNotNull() & F.col("revenue").isNotNull() & F.col("ship_date").isNotNull()
    # Derived columns are added after the ranking, so that its shuffle moves only the raw ones.
    base = with_date_and_revenue(raw).select(*raw.columns, (~complete).alias("_incomplete"))
    order = [F.col("_incomplete").asc()] + _asc(
        ["ship_to", "hq_name", "program_status", "check_out", "qty", "fob_post_adj", "price", "delivery_mode",
         "batch_id", "exported_at"]
    )
    ranked = with_date_and_revenue(_ranked(base, ["sales_id", "load_id", "item_id"], order, cfg))
    flags = {
        "f_dup": flag(F.col("dup_count") > 1),
        "f_qty": flag(F.col("cases").isNull() | (F.col("cases") <= 0)),
        "f_load": flag(F.col("load_id").isNull()),
        "f_customer": flag(F.col("ship_to").isNull()),
        "f_hq": flag(F.col("hq_name").isNull()),
        "f_item": flag(F.col("item_id").isNull()),
        "f_date": flag(F.col("ship_date").isNull()),
        "f_price": flag(F.col("fob_price").isNull()),
        "f_revenue": flag(F.col("revenue").isNull()),
        "f_status": flag(norm("program_status").isNull() | ~norm("program_status").isin(SALES_STATUSES)),
    }
    blocking = ["f_dup", "f_qty", "f_load", "f_customer", "f_hq", "f_item", "f_date", "f_price", "f_revenue"]
    out = ranked.withColumns(flags)
    out = out.withColumn("is_clean", flag(sum(F.col(f) for f in blocking) == 0))
    return out.select(
        "sales_id", "load_id", "item_id", "ship_to", "hq_name", "program_status", "ship_date", "cases",
        "fob_price", "revenue", "dup_rank", "dup_count", *flags, "is_clean",
    )


def load_delivery_modes(raw_sales: DataFrame) -> DataFrame:
    """One delivery mode per load: any delivered line wins, else any pick-up.

    Reads raw lines, dirty ones included; case and blanks do not matter. A
    load whose lines carry neither mode gets NULL. The rollup is a partial
    aggregation, so a load with many lines is combined map-side.
    """
    mode = norm("delivery_mode")
    return (
        raw_sales.where(F.col("load_id").isNotNull())
        .groupBy("load_id")
        .agg(F.max(flag(mode == "DLV")).alias("_dlv"), F.max(flag(mode == "PUP")).alias("_pup"))
        .select("load_id", F.when(F.col("_dlv") == 1, "DLV").when(F.col("_pup") == 1, "PUP").alias("mode"))
    )


def stage_load_freight(raw_loads: DataFrame, modes: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Staged loads with mode, margin, freight status, fill band and flags.

    Margin and margin % exist only for loads that are not picked up, with a
    positive charge and a known cost. A charge that is NULL or 0 on a load
    that is not picked up is suspect and keeps the load out of the fact.
    """
    charged, cost, pallets, mode = F.col("charged"), F.col("cost"), F.col("pallets"), F.col("mode")
    base = raw_loads.select(
        "load_id",
        F.col("carrier_name").alias("carrier_id"),
        "warehouse", "ship_date", "carrier_name",
        parse_date("ship_date", *LOAD_DATE_FORMATS, shape=LOAD_DATE_SHAPE).alias("load_date"),
        F.col("shipping_charged").alias("charged"),
        F.col("shipping_cost").alias("cost"),
        "pallets", "batch_id", "exported_at",
    )
    complete = charged.isNotNull() & cost.isNotNull() & pallets.isNotNull()
    order = [F.when(complete, 0).otherwise(1).asc(), charged.desc_nulls_last()] + _asc(
        ["carrier_name", "warehouse", "ship_date", "cost", "pallets", "batch_id", "exported_at"]
    )
    # Ranking reads its rows several times, so the modes are joined after it.
    ranked = _ranked(base, ["load_id"], order, cfg).join(modes, "load_id", "left")
    not_pickup = mode.isNull() | (mode != "PUP")
    margin_ok = not_pickup & (charged > 0) & cost.isNotNull()
    derived = ranked.withColumns({
        "margin": F.when(margin_ok, charged - cost),
        "status": F.when(charged.isNull(), "Missing (Null)")
        .when((mode == "PUP") & (charged == 0), "Valid Zero (FOB)")
        .when((mode == "PUP") & (charged > 0), "FOB with Freight (Review)")
        .when((mode == "DLV") & (charged == 0), "Missing Freight (DLV)")
        .when((mode == "DLV") & (charged > 0), "Freight Charged (DLV)")
        .otherwise("Review"),
        "band": F.when(pallets.isNull(), "UNKNOWN")
        .when(pallets >= cfg.full_pallets, "Full")
        .when(pallets >= cfg.partial_pallets, "Partial")
        .otherwise("Underutilized"),
        "fill": pallets.cast("double") / F.lit(float(cfg.truck_pallets)),
        "suspect": flag((charged.isNull() | (charged == 0)) & not_pickup),
    }).withColumn("margin_pct", F.col("margin").cast("double") / charged.cast("double"))
    unclean = (
        F.col("load_id").isNull() | F.col("carrier_id").isNull() | F.col("load_date").isNull() | cost.isNull()
        | pallets.isNull() | (F.col("dup_count") > 1) | (F.col("suspect") == 1)
    )
    return derived.withColumn("is_clean", flag(~unclean)).select(
        "load_id", "carrier_id", "warehouse", "load_date", "charged", "cost", "pallets", "mode", "margin",
        "margin_pct", "status", "band", "fill", "dup_rank", "dup_count", "suspect", "is_clean",
    )


def alias_lookup(aliases: DataFrame, kind: str, name: str) -> DataFrame:
    """(alias, canonical) pairs of one kind, with the canonical renamed."""
    return aliases.where(F.col("kind") == kind).select(F.col("alias").alias(f"_{name}_alias"), F.col("canonical").alias(name))


def stage_contract_rules(raw: DataFrame, aliases: DataFrame, cfg: WarehouseConfig | None = None) -> DataFrame:
    """Staged contract rules keyed on canonical HQ and commodity.

    Typed account and commodity text is mapped through the alias table after
    upper-casing and trimming. Copies of a key are ranked with a priced, lower
    price first; only rank 1 can be clean, and Open Market rules never are.
    """
    hq = alias_lookup(aliases, "HQ", "hq_id")
    com = alias_lookup(aliases, "COMMODITY", "commodity_id")
    mapped = (
        raw.withColumn("_hq_norm", norm("customer_hq"))
        .withColumn("_com_norm", norm("commodity"))
        .join(hq, F.col("_hq_norm") == F.col("_hq_id_alias"), "left")
        .join(com, F.col("_com_norm") == F.col("_commodity_id_alias"), "left")
        .select("customer_hq", "commodity", "hq_id", "commodity_id", "contract_fob", "program_status", "batch_id")
    )
    order = [F.when(F.col("contract_fob").isNotNull(), 0).otherwise(1).asc(), F.col("contract_fob").asc_nulls_last()]
    order += _asc(["customer_hq", "commodity", "program_status", "batch_id"])
    ranked = _ranked(mapped.withColumn("rule_key", key_text("hq_id", "commodity_id")), ["hq_id", "commodity_id"], order, cfg)
    # Rules per HQ as a pre-aggregated count joined back (NULL HQ is one value),
    # so a chain with very many rules is not gathered into one window task.
    scopes = mapped.groupBy(F.col("hq_id").alias("_scope_hq")).agg(F.count(F.lit(1)).cast("long").alias("scope_count"))
    ranked = ranked.join(scopes, ranked["hq_id"].eqNullSafe(scopes["_scope_hq"]), "left").drop("_scope_hq")
    staged = ranked.withColumns({
        "tier": F.when(F.col("hq_id").isNotNull() & F.col("commodity_id").isNotNull(), "Tier3_HQCommodity").otherwise(
            "Unclassified"
        ),
        "f_unmapped_hq": flag(F.col("customer_hq").isNotNull() & F.col("hq_id").isNull()),
        "f_unmapped_commodity": flag(F.col("commodity").isNotNull() & F.col("commodity_id").isNull()),
        "f_open_market": flag(norm("program_status") == "OPEN MARKET"),
    })
    unclean = (
        F.col("hq_id").isNull() | F.col("commodity_id").isNull() | F.col("contract_fob").isNull()
        | (F.col("contract_fob") < 0) | (F.col("dup_rank") > 1) | (F.col("f_open_market") == 1)
    )
    return staged.withColumn("is_clean", flag(~unclean)).select(
        "customer_hq", "commodity", "hq_id", "commodity_id", "contract_fob", "program_status", "rule_key",
        "dup_rank", "dup_count", "scope_count", "tier", "f_unmapped_hq", "f_unmapped_commodity", "f_open_market",
        "is_clean",
    )


def stage_products(
    products: DataFrame, item_map: DataFrame, excluded: DataFrame, cfg: WarehouseConfig | None = None
) -> DataFrame:
    """Staged item master with mapped commodity and non-produce marks.

    Both lookups compare upper-cased, trimmed item IDs and run before the
    duplicate ranking, so a repeated lookup row repeats the product row.
    """
    mp = item_map.select(norm("item_id").alias("_map_id"), F.col("commodity_id").alias("_mapped"))
    ex = excluded.select(norm("item_id").alias("_ex_id"), F.col("exclude_reason").alias("_reason"))
    joined = (
        products.withColumn("_id", norm("item_id"))
        .join(mp, F.col("_id") == F.col("_map_id"), "left")
        .join(ex, F.col("_id") == F.col("_ex_id"), "left")
        .withColumn("commodity_id_src", F.col("commodity_id"))
        .withColumn("commodity_id", F.when(F.col("_mapped") != "UNKNOWN", F.col("_mapped")))
        .withColumn("non_produce", flag(F.col("_ex_id").isNotNull()))
    )
    order = [
        F.when(F.col("commodity_id").isNotNull(), 0).otherwise(1).asc(),
        F.when(F.col("active_flag") == "Y", 0).otherwise(1).asc(),
    ] + _asc(
        ["commodity_id", "item_description", "item_category", "pack_size", "unit_of_measure", "organic_flag",
         "active_flag", "weight_per_case", "source_system", "commodity_id_src", "_reason"]
    )
    ranked = _ranked(joined, ["item_id"], order, cfg)
    uom = norm("unit_of_measure")
    flags = {
        "f_no_commodity": flag(F.col("commodity_id").isNull()),
        "f_no_description": flag(blank("item_description")),
        "f_uom": flag(uom.isNull() | ~uom.isin(PRODUCT_UOMS)),
        "f_inactive": flag(F.col("active_flag").isNull() | (F.col("active_flag") == "N")),
    }
    unclean = (
        F.col("item_id").isNull() | F.col("commodity_id").isNull() | (F.col("dup_count") > 1)
        | blank("item_description") | (F.col("non_produce") == 1)
    )
    return ranked.withColumns(flags).withColumn("is_clean", flag(~unclean)).select(
        "item_id", "commodity_id", "item_description", "unit_of_measure", "non_produce", "dup_rank", "dup_count",
        *flags, "is_clean",
    )


def stage_customers(customers: DataFrame, cfg: WarehouseConfig | None = None) -> DataFrame:
    """Staged customer master: trimmed names, normalised status, flags.

    ``OPEN MARKET`` keeps its inner space and so fails the status rule, as
    the account file and the status list spell it differently.
    """
    base = customers.select(
        "customer_id",
        F.col("customer_hq_id").alias("hq_id"),
        F.trim("customer_name").alias("customer_name"),
        F.trim("customer_hq_name").alias("hq_name"),
        (F.regexp_replace(norm("status"), " ", "") if cfg and cfg.status_without_spaces else norm("status"))
        .alias("status"),
        "customer_hq_id", F.col("customer_name").alias("_name_raw"), "customer_hq_name", "status_key",
        F.col("status").alias("_status_raw"), "region", "segment", "sales_rep_id", "active_flag",
    )
    order = [
        F.when(F.col("active_flag") == "Y", 0).otherwise(1).asc(),
        F.when(F.col("hq_id").isNotNull(), 0).otherwise(1).asc(),
    ] + _asc(
        ["customer_hq_id", "_name_raw", "customer_hq_name", "status_key", "_status_raw", "region", "segment",
         "sales_rep_id", "active_flag"]
    )
    ranked = _ranked(base, ["customer_id"], order, cfg)
    status = F.col("status")
    flags = {
        "f_no_name": flag(blank("customer_name")),
        "f_no_hq": flag(F.col("hq_id").isNull()),
        "f_status": flag(status.isNull() | ~status.isin(CUSTOMER_STATUSES)),
        "f_inactive": flag(F.col("active_flag").isNull() | (F.col("active_flag") == "N")),
        "f_contract_no_hq": flag((status == "CONTRACT") & F.col("hq_id").isNull()),
    }
    unclean = (
        F.col("customer_id").isNull() | blank("customer_name") | status.isNull() | ~status.isin(CUSTOMER_STATUSES)
        | (F.col("dup_count") > 1)
    )
    return ranked.withColumns(flags).withColumn("is_clean", flag(~F.coalesce(unclean, F.lit(True)))).select(
        "customer_id", "hq_id", "customer_name", "hq_name", "status", "dup_rank", "dup_count", *flags, "is_clean",
    )


def canonicalize_names(raw_rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """How each typed contract account and commodity spelling maps.

    One row per distinct (kind, text); spellings that differ only in case or
    blanks are separate rows sharing a canonical name.
    """
    typed = raw_rules.select(F.lit("HQ").alias("kind"), F.col("customer_hq").alias("raw_text")).unionByName(
        raw_rules.select(F.lit("COMMODITY").alias("kind"), F.col("commodity").alias("raw_text"))
    ).where(F.col("raw_text").isNotNull())
    counted = typed.groupBy("kind", "raw_text").agg(F.count(F.lit(1)).alias("rules"))
    al = aliases.select(F.col("kind").alias("_k"), F.col("alias").alias("_a"), "canonical")
    out = counted.join(al, (F.col("kind") == F.col("_k")) & (norm("raw_text") == F.col("_a")), "left")
    return out.select("kind", "raw_text", "canonical", "rules", flag(F.col("canonical").isNotNull()).alias("mapped"))
