"""Declared schemas of the exports, so reads never depend on inference."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


ORDER_LINES = StructType(
    _strings(
        "sales_id", "load_id", "ship_to", "hq_name", "program_status", "item_id", "check_out", "qty",
        "fob_post_adj", "price", "delivery_mode", "commodity_name", "product_name", "source_system", "batch_id",
    )
    + [StructField("exported_at", TimestampType())]
)

LEGACY_ORDER_LINES = StructType(
    _strings("sales_id")
    + [StructField("fact_key", LongType())]
    + _strings(
        "load_id", "ship_to", "customer_name", "hq_name", "program_status", "item_id", "check_out", "qty",
        "fob_post_adj", "price", "commodity_name", "product_name",
    )
)

LOAD_FREIGHT = StructType(
    _strings("load_id", "carrier_name", "warehouse", "ship_date", "shipping_charged", "shipping_cost")
    + [StructField("pallets", DecimalType(10, 2))]
    + _strings("source_system", "batch_id")
    + [StructField("exported_at", TimestampType())]
)

CONTRACT_RULES = StructType(
    _strings("customer_hq", "commodity", "contract_fob", "program_status", "source_system", "batch_id")
)

NAME_ALIASES = StructType(_strings("kind", "alias", "canonical"))

DATED_RULES = StructType(
    [StructField("rule_key", LongType())]
    + _strings("customer_id", "customer_hq_id", "item_id", "commodity_id")
    + [
        StructField("contract_fob", DecimalType(18, 6)),
        StructField("effective_date", DateType()),
        StructField("expiration_date", DateType()),
    ]
    + _strings("contract_type", "contract_status")
)

ITEM_MAP = StructType(_strings("item_id", "commodity_id"))
EXCLUDED_ITEMS = StructType(_strings("item_id", "exclude_reason"))

PRODUCT_MASTER = StructType(
    _strings(
        "item_id", "commodity_id", "item_description", "item_category", "pack_size", "unit_of_measure",
        "organic_flag", "active_flag", "weight_per_case", "source_system",
    )
)

CUSTOMER_MASTER = StructType(
    _strings(
        "customer_id", "customer_hq_id", "customer_name", "customer_hq_name", "status_key", "status", "region",
        "segment", "sales_rep_id", "active_flag",
    )
)

SHIP_TO_REF = StructType(
    _strings("ship_to_id", "customer_id", "ship_to_name", "city", "state_province", "active_flag")
)

COMMODITY_REF = StructType(
    _strings(
        "commodity_id", "commodity_name", "commodity_group", "commodity_category", "seasonality_window",
        "active_flag",
    )
)

EXPORTS = {
    "order_lines": ORDER_LINES,
    "legacy_order_lines": LEGACY_ORDER_LINES,
    "load_freight": LOAD_FREIGHT,
    "contract_rules": CONTRACT_RULES,
    "name_aliases": NAME_ALIASES,
    "dated_rules": DATED_RULES,
    "item_map": ITEM_MAP,
    "excluded_items": EXCLUDED_ITEMS,
    "product_master": PRODUCT_MASTER,
    "customer_master": CUSTOMER_MASTER,
    "ship_to_ref": SHIP_TO_REF,
    "commodity_ref": COMMODITY_REF,
}
