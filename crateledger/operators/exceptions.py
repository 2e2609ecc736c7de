"""Exception detectors and the unified exception log.

Each detector is a filter over one layer, written so a table is scanned once:
the data-quality rules of a staged table are evaluated as an array of rule
structs, filtered and exploded, instead of one scan per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


from crateledger.config import WarehouseConfig
from crateledger.functions.dates import in_calendar
from crateledger.functions.ranking import tasks_for
from crateledger.functions.text import flag, key_text
from crateledger.operators.dimensions import known

IMPACT = "decimal(38,10)"


def impact_band(impact: Column, bands: tuple) -> Column:
    """Loss bands by inclusive lower bounds; below the last is Critical."""
    expr = None
    for bound, label in bands:
        expr = F.when(impact >= bound, label) if expr is None else expr.when(impact >= bound, label)
    return expr.otherwise("Critical")


def _customer_ids(customers: DataFrame) -> DataFrame:
    return known(customers, "customer_key").select(
        F.col("customer_key").alias("_ck"), F.col("customer_id"), F.col("status_code")
    )


def exc_missing_contract_pricing(wide: DataFrame, customers: DataFrame) -> DataFrame:
    """Unmatched lines of customers on the CONTRACT program."""
    c = _customer_ids(customers)
    rows = wide.where((F.col("no_match") == 1) & (F.col("customer_key") != -1)).join(
        c, F.col("customer_key") == F.col("_ck"), "inner"
    ).where(F.col("status_code") == "CONTRACT")
    return rows.select(
        "sales_id", "load_id", "item_id", "customer_id",
        F.lit("MISSING_CONTRACT_PRICING").alias("exception_type"), F.lit("HIGH").alias("severity"),
    )


def exc_negative_fob_variance(wide: DataFrame, customers: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Lines sold below contract, banded by the size of the loss."""
    c = _customer_ids(customers)
    rows = wide.where(
        (F.col("negative_variance") == 1) & (F.col("customer_key") != -1) & in_calendar("ship_date", cfg)
    ).join(c, F.col("customer_key") == F.col("_ck"), "inner")
    return rows.select(
        "sales_id", "load_id", "item_id", "customer_id", F.col("total_variance").alias("impact"),
        impact_band(F.col("total_variance"), cfg.variance_bands).alias("band"),
        F.lit("NEGATIVE_FOB_VARIANCE").alias("exception_type"), F.lit("HIGH").alias("severity"),
    )


def exc_negative_freight_margin(loads: DataFrame, carriers: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Loads that lost money on freight, banded by the size of the loss."""
    cr = known(carriers, "carrier_key").select(F.col("carrier_key").alias("_kk"), "carrier_id")
    rows = loads.where(
        (F.col("margin") < 0) & (F.col("carrier_key") != -1) & in_calendar("load_date", cfg)
    ).join(cr, F.col("carrier_key") == F.col("_kk"), "inner")
    return rows.select(
        "load_id", "carrier_id", F.col("margin").alias("impact"),
        impact_band(F.col("margin"), cfg.freight_bands).alias("band"),
        F.lit("NEGATIVE_FREIGHT_MARGIN").alias("exception_type"), F.lit("HIGH").alias("severity"),
    )


def exc_missing_mappings(staged_products: DataFrame, staged_sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged items without a commodity, and staged lines whose customer is
    not in the customer dimension (one row per qualifying staged row)."""
    items = staged_products.where(F.col("commodity_id").isNull()).select(
        F.lit("MISSING_COMMODITY_MAPPING").alias("exception_type"), F.lit("MEDIUM").alias("severity"),
        F.col("item_id").alias("entity_id"), F.lit(None).cast("string").alias("sales_id"),
    )
    ids = known(customers, "customer_key").select(F.col("customer_id").alias("_cid"))
    lines = staged_sales.where(F.col("ship_to").isNotNull())
    missing = lines.join(ids, lines["ship_to"] == ids["_cid"], "left_anti").select(
        F.lit("MISSING_CUSTOMER_MAPPING").alias("exception_type"), F.lit("HIGH").alias("severity"),
        F.col("ship_to").alias("entity_id"), "sales_id",
    )
    return items.unionByName(missing)


def _rule_rows(df: DataFrame, rules: list[tuple[str, Column]], entity: Column) -> DataFrame:
    """One row per (row, violated rule) from a single scan of ``df``."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (
        df.select(F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("exception_type"),
                  entity.alias("entity_id"), "dup_rank", "dup_count")
        .withColumn("severity", F.lit("HIGH"))
    )


def exc_data_quality(staged_sales: DataFrame, staged_loads: DataFrame, staged_contracts: DataFrame) -> DataFrame:
    """Every staged row breaking a duplicate, quantity or missing-load rule."""
    sales = _rule_rows(
        staged_sales,
        [
            ("DUPLICATE_SALES_LINE_KEY", F.col("dup_count") > 1),
            ("INVALID_QUANTITY", F.col("f_qty") == 1),
            ("MISSING_LOAD_ID", F.col("load_id").isNull()),
        ],
        key_text("sales_id", "load_id", "item_id"),
    )
    loads = _rule_rows(staged_loads, [("DUPLICATE_LOAD_ID", F.col("dup_count") > 1)], F.col("load_id"))
    rules = _rule_rows(staged_contracts, [("DUPLICATE_CONTRACT_KEY", F.col("dup_count") > 1)], F.col("rule_key"))
    cols = ["exception_type", "entity_id", "dup_rank", "dup_count", "severity"]
    return sales.select(*cols).unionByName(loads.select(*cols)).unionByName(rules.select(*cols))


def exc_extended(staged_sales: DataFrame, ship_tos: DataFrame, dated_rules: DataFrame, loads: DataFrame,
                 cfg: WarehouseConfig) -> DataFrame:
    """Three further rules: missing ship-to, inverted contract dates and
    under-utilized loads, in the exception layout with status OPEN."""
    ids = known(ship_tos, "ship_to_key").select(F.col("ship_to_id").alias("_sid"))
    lines = staged_sales.where(F.col("ship_to").isNotNull())
    shipto = lines.join(ids, lines["ship_to"] == ids["_sid"], "left_anti").select(
        F.lit("MISSING_SHIPTO").alias("exception_type"), F.lit("MEDIUM").alias("severity"),
        F.col("ship_to").alias("entity_id"),
    )
    inverted = dated_rules.where(
        F.col("effective_date").isNotNull() & F.col("expiration_date").isNotNull()
        & (F.col("expiration_date") < F.col("effective_date"))
    ).select(
        F.lit("INVERTED_CONTRACT_DATES").alias("exception_type"), F.lit("HIGH").alias("severity"),
        F.col("rule_key").cast("string").alias("entity_id"),
    )
    under = loads.where(F.col("pallets") < cfg.partial_pallets).select(
        F.lit("UNDERUTILIZED_LOAD").alias("exception_type"), F.lit("MEDIUM").alias("severity"),
        F.col("load_id").alias("entity_id"),
    )
    return shipto.unionByName(inverted).unionByName(under).withColumn("status", F.lit("OPEN"))


def exception_log(mcp: DataFrame, nfv: DataFrame, nfm: DataFrame, maps: DataFrame, dq: DataFrame) -> DataFrame:
    """All exceptions in one layout, each OPEN.

    IDs are built from the entity and are not unique for mapping and
    data-quality rows, so they are labels, never keys.
    """
    line_key = key_text("sales_id", "load_id", "item_id")
    none = F.lit(None).cast("string")

    def shape(df, prefix, owner, primary, sec_type, sec_id, impact):
        return df.select(
            prefix.alias("exception_id"), "exception_type", "severity", owner.alias("owner"),
            primary.alias("primary_id"), F.lit(sec_type).alias("secondary_type"), sec_id.alias("secondary_id"),
            impact.cast(IMPACT).alias("impact"), F.lit("OPEN").alias("status"),
        )

    parts = [
        shape(mcp, F.concat(F.lit("MCP-"), line_key), F.lit("CONTRACT_MANAGEMENT"), F.col("sales_id"), "Customer",
              F.col("customer_id"), F.lit(None)),
        shape(nfv, F.concat(F.lit("NFV-"), line_key), F.lit("PRICING"), F.col("sales_id"), "Customer",
              F.col("customer_id"), F.col("impact")),
        shape(nfm, F.concat(F.lit("NFM-"), F.col("load_id")), F.lit("FREIGHT_OPERATIONS"), F.col("load_id"), "Carrier",
              F.col("carrier_id"), F.col("impact")),
        shape(maps, F.concat(F.lit("MAP-"), F.col("exception_type"), F.lit("-"), F.col("entity_id")),
              F.when(F.col("exception_type") == "MISSING_COMMODITY_MAPPING", "PRODUCT_MASTER").otherwise("CUSTOMER_MASTER"),
              F.col("entity_id"), "Transaction", none, F.lit(None)),
        shape(dq, F.concat(F.lit("DQ-"), F.col("exception_type"), F.lit("-"), F.col("entity_id")),
              F.lit("DATA_OPERATIONS"), F.col("entity_id"), "SourceRecord", none, F.lit(None)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exception_resolution_tracking(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """What became of each exception between two exception logs.

    One row per exception ID of either log; IDs only in the earlier one are
    RESOLVED. Both logs are summed in one aggregation, without a join. An ID
    names its type and owner, so they are part of its key; rows without an ID
    are one group.
    """
    columns = ["exception_id", "exception_type", "owner", "impact"]
    logs = earlier.select(*columns), current.select(*columns)
    both = logs[0].withColumn("_now", F.lit(False)).unionByName(logs[1].withColumn("_now", F.lit(True)))
    now, has_id = F.col("_now"), F.col("exception_id").isNotNull()
    nameless = logs[0].unionByName(logs[1]).where(~has_id)
    names = [F.coalesce(F.when(has_id, F.col(c)), nameless.agg(F.min(c)).scalar()).alias(c) for c in ("exception_type", "owner")]
    # Most IDs occur once in a log, so sums before the shuffle would only fill the memory.
    dealt = both.select("exception_id", *names, "impact", "_now").repartition(tasks_for(both), "exception_id")
    return dealt.groupBy("exception_id", "exception_type", "owner").agg(
        F.count(F.when(~now, 1)).alias("rows_before"), F.count(F.when(now, 1)).alias("rows_now"),
        F.sum(F.when(~now, F.col("impact"))).cast(IMPACT).alias("impact_before"),
        F.sum(F.when(now, F.col("impact"))).cast(IMPACT).alias("impact_now"),
    ).select(
        "exception_id", "exception_type", "owner",
        F.when(F.col("rows_now") > 0, "OPEN").otherwise("RESOLVED").alias("status"),
        flag(F.col("rows_before") == 0).alias("is_new"), "rows_before", "rows_now", "impact_before", "impact_now")
