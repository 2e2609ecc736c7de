"""Reading the exports and typing them into the raw layer.

Each ``ingest_*`` function is a pure DataFrame transform from an export as
delivered to its raw table: columns are typed by name, currency text is
cleaned, and nothing is trimmed or re-cased, so staging sees what the source
systems wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crateledger.functions.dates import serial_to_date
from crateledger.functions.text import decimal_text, money_text, strict_decimal
from crateledger.sources.schemas import EXPORTS


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One export table as Parquet, read with its declared schema.

    Only the declared columns are selected, so later projections prune the
    scan down to the columns a job actually uses.
    """
    schema = EXPORTS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Quoted empty text is read as this character first, or it would count as missing.
EMPTY = "\0"
# A quote in a value is doubled.
CSV_FORMAT = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": EMPTY,
    # Keep padded text as delivered: staging decides what to trim.
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_export_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """An export delivered as one or more CSV files with a header.

    Columns are found by the header, read as text and cast to the declared
    schema. Quoted values may hold commas, quotes and line breaks; ``""`` is
    empty text and nothing at all a missing value. The files of one export
    must agree in their columns' order, or the read fails. A file with line
    breaks in values can't be split, so large exports should come as many files.
    """
    names = spark.read.options(**CSV_FORMAT).csv(path).columns
    raw = spark.read.options(**CSV_FORMAT, enforceSchema=False).schema(", ".join(f"`{n}` string" for n in names)).csv(path)
    text = {f.name: F.when(F.col(f"`{f.name}`") == EMPTY, "").otherwise(F.col(f"`{f.name}`")) for f in EXPORTS[name].fields}
    return raw.select(*[text[f.name].cast(f.dataType).alias(f.name) for f in EXPORTS[name].fields])


def has_ids() -> Column:
    """True for sales rows that name their order and load."""
    return F.col("sales_id").isNotNull() & F.col("load_id").isNotNull()


def ingest_order_lines(export: DataFrame) -> DataFrame:
    """Raw sales lines: rows without an order or load ID are dropped."""
    return typed_order_lines(export.where(has_ids()))


def typed_order_lines(export: DataFrame) -> DataFrame:
    """Sales lines with their numbers typed.

    ``qty`` and ``price`` must be numeric text (a non-number fails the job);
    the adjusted price falls back to the list price when it is not a number.
    """
    price = strict_decimal("price", 18, 6)
    return export.select(
        "sales_id", "load_id", "ship_to", "hq_name", "program_status", "item_id", "check_out",
        strict_decimal("qty", 18, 4).alias("qty"),
        F.coalesce(decimal_text("fob_post_adj", 18, 6), price).alias("fob_post_adj"),
        price.alias("price"),
        "delivery_mode", "batch_id", "exported_at",
    )


def ingest_legacy_order_lines(export: DataFrame) -> DataFrame:
    """The older sales layout in the raw sales shape.

    Check-out arrives as a spreadsheet day serial; it becomes a date (rounded
    to the nearest day, halves to even) and the live ``M/d/yyyy 0:00`` text.
    The layout has no delivery mode.
    """
    ship_date = serial_to_date("check_out")
    price = strict_decimal("price", 18, 6)
    return export.select(
        "sales_id", "fact_key", "load_id", "ship_to", "customer_name", "hq_name", "program_status", "item_id",
        ship_date.alias("ship_date"),
        F.when(ship_date.isNotNull(), F.concat(F.date_format(ship_date, "M/d/yyyy"), F.lit(" 0:00"))).alias(
            "check_out_text"
        ),
        strict_decimal("qty", 18, 4).alias("qty"),
        F.coalesce(decimal_text("fob_post_adj", 18, 6), price).alias("fob_post_adj"),
        price.alias("price"),
        F.lit(None).cast("string").alias("delivery_mode"),
    )


def ingest_load_freight(export: DataFrame, keep_sign: bool = False) -> DataFrame:
    """Raw loads with both money columns cleaned to decimal(18,4)."""
    return export.select(
        "load_id", "carrier_name", "warehouse", "ship_date",
        money_text("shipping_charged", 18, 4, keep_sign).alias("shipping_charged"),
        money_text("shipping_cost", 18, 4, keep_sign).alias("shipping_cost"),
        F.col("pallets").cast("decimal(10,2)").alias("pallets"),
        "batch_id", "exported_at",
    )


def ingest_contract_rules(export: DataFrame, keep_sign: bool = False) -> DataFrame:
    """Raw contract rules with the price text cleaned to decimal(18,6)."""
    return export.select(
        "customer_hq", "commodity", money_text("contract_fob", 18, 6, keep_sign).alias("contract_fob"),
        "program_status", "batch_id",
    )


def derive_customer_accounts(export: DataFrame) -> DataFrame:
    """A customer master built from the sales export alone.

    One row per distinct (ship-to, HQ, status) text; the HQ name doubles as
    the customer name and every account counts as active.
    """
    accounts = export.where(F.col("ship_to").isNotNull()).select("ship_to", "hq_name", "program_status").distinct()
    return accounts.select(
        F.col("ship_to").alias("customer_id"),
        F.col("hq_name").alias("customer_hq_id"),
        F.col("hq_name").alias("customer_name"),
        F.col("hq_name").alias("customer_hq_name"),
        F.col("program_status").alias("status"),
        F.lit("Y").alias("active_flag"),
    )


def derive_item_catalog(export: DataFrame) -> DataFrame:
    """An item master built from the sales export: distinct items with names."""
    items = export.where(F.col("item_id").isNotNull()).select("item_id", "commodity_name", "product_name").distinct()
    return items.select(
        "item_id", "commodity_name", F.col("product_name").alias("item_description"), F.lit("Y").alias("active_flag")
    )


def ingest_item_lookups(item_map: DataFrame, excluded: DataFrame) -> DataFrame:
    """Item-to-commodity map and non-produce list as one tagged lookup table."""
    mapped = item_map.select(F.lit("MAP").alias("lookup"), "item_id", F.col("commodity_id").alias("value"))
    excl = excluded.select(F.lit("EXCLUDE").alias("lookup"), "item_id", F.col("exclude_reason").alias("value"))
    return mapped.unionByName(excl)
