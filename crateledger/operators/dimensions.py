"""Dimensions: one row per natural key, dense surrogate keys, unknown member.

Surrogate keys number natural keys 1..n in ascending order through
:func:`dense_keys`, which sorts across range partitions instead of one global
window task. Every dimension carries a ``-1`` member that failed lookups
resolve to. Winners among copies are chosen with a ``min`` over a struct of
sort keys, an aggregate that combines map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from crateledger.config import WarehouseConfig
from crateledger.functions.dates import date_key, fiscal_period, fiscal_quarter, fiscal_year
from crateledger.functions.ranking import dense_keys

# Customer status codes with their surrogate keys, labels and sort order.
CUSTOMER_STATUS_ROWS = [
    (1, "CONTRACT", "Contract", "Sold under a negotiated contract price", 1),
    (2, "COMMIT", "Commit", "Committed volume without a fixed contract price", 2),
    (3, "OPENMARKET", "Open Market", "Sold at the market price of the day", 3),
    (-1, "UNKNOWN", "Unknown", "Status missing or not recognised", 99),
]


def _nulls_last_key(cols: list[str]) -> list[Column]:
    """Struct fields that sort each column ascending with NULLs last."""
    out = []
    for x in cols:
        out += [F.col(x).isNull().alias(f"_n_{x}"), F.col(x).alias(f"_v_{x}")]
    return out


def pick_one(df: DataFrame, key: str, prefer: list[Column], cols: list[str]) -> DataFrame:
    """The preferred row per non-NULL key: ``prefer`` first, then ``cols``
    ascending with NULLs last. Returns the key, ``cols`` and ``copies``."""
    sort_key = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(prefer)], *_nulls_last_key(cols))
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(sort_key.alias("k"), *[F.col(x) for x in cols])).alias("_best"),
             F.count(F.lit(1)).alias("copies"))
    )
    return best.select(key, *[F.col(f"_best.{x}").alias(x) for x in cols], F.col("copies").cast("long"))


def with_surrogate_key(df: DataFrame, natural: str, key: str, unknown: dict, cfg: WarehouseConfig) -> DataFrame:
    """Attach dense keys 1..n by ascending ``natural`` and add the -1 member."""
    keys = dense_keys(df, natural, key, cfg.range_partitions)
    body = df.join(keys, natural, "inner")
    return body.unionByName(single_row(body, unknown))


def single_row(like: DataFrame, values: dict) -> DataFrame:
    """One literal row in the schema of ``like``; absent columns are NULL."""
    schema = StructType([StructField(f.name, f.dataType, True) for f in like.schema.fields])
    return like.sparkSession.createDataFrame([tuple(values.get(c) for c in like.columns)], schema)


def assign_surrogate_keys(df: DataFrame, natural: str, out: str = "surrogate_key", cfg: WarehouseConfig | None = None) -> DataFrame:
    """Natural key and its dense surrogate key, plus the ``UNKNOWN``/-1 row."""
    cfg = cfg or WarehouseConfig()
    keys = dense_keys(df, natural, out, cfg.range_partitions)
    unknown = df.sparkSession.createDataFrame([("UNKNOWN", -1)], f"{natural} string, {out} bigint")
    return keys.select(natural, out).unionByName(unknown)


def dim_date(spark: SparkSession, cfg: WarehouseConfig) -> DataFrame:
    """One row per calendar day plus the unknown member (key -1).

    Weekday counts 0 for Sunday; fiscal years start in ``fiscal_start_month``
    and are named for the year they end.
    """
    days = spark.range(cfg.calendar_days).select(F.date_add(F.lit(cfg.calendar_start), F.col("id").cast("int")).alias("d"))
    d = F.col("d")
    body = days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.dayofweek(d) - 1).cast("int").alias("day_of_week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).cast("int").alias("is_weekend"),
        F.lit(0).cast("int").alias("is_holiday"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias("quarter_label"),
        fiscal_year(d, cfg).alias("fiscal_year"),
        fiscal_quarter(d, cfg).alias("fiscal_quarter"),
        fiscal_period(d, cfg).alias("fiscal_period"),
    )
    unknown = {c: None for c in body.columns}
    unknown.update(date_key=-1, month_name="Unknown", day_name="Unknown", year_month="Unknown", quarter_label="Unknown")
    return body.unionByName(single_row(body, unknown))


def dim_customer_status(spark: SparkSession) -> DataFrame:
    """The four customer statuses, fixed by the business."""
    schema = StructType([
        StructField("status_key", IntegerType()), StructField("status_code", StringType()),
        StructField("status_name", StringType()), StructField("description", StringType()),
        StructField("sort_order", IntegerType()),
    ])
    return spark.createDataFrame(CUSTOMER_STATUS_ROWS, schema)


def dim_commodity(commodity_ref: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Commodity dimension: active copy preferred, blank group defaults to ID."""
    best = pick_one(
        commodity_ref, "commodity_id", [F.when(F.col("active_flag") == "Y", 0).otherwise(1)],
        ["commodity_name", "commodity_group", "commodity_category", "seasonality_window", "active_flag"],
    )
    body = best.select(
        "commodity_id", "commodity_name",
        F.when(F.col("commodity_group").isNull() | (F.trim("commodity_group") == ""), F.col("commodity_id"))
        .otherwise(F.col("commodity_group")).alias("commodity_group"),
        "commodity_category",
        F.when(F.col("active_flag") == "Y", 1).otherwise(0).cast("int").alias("is_active"),
    )
    unknown = dict(commodity_key=-1, commodity_id="UNKNOWN", commodity_name="Unknown", commodity_group="UNKNOWN",
                   commodity_category="UNKNOWN", is_active=1)
    dim = with_surrogate_key(body, "commodity_id", "commodity_key", unknown, cfg)
    return dim.select("commodity_key", "commodity_id", "commodity_name", "commodity_group", "commodity_category", "is_active")


def dim_carrier(staged_loads: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Carriers seen on clean loads, with first and last load dates."""
    body = (
        staged_loads.where(F.col("is_clean") == 1)
        .groupBy("carrier_id")
        .agg(F.min("load_date").alias("first_load_date"), F.max("load_date").alias("last_load_date"))
        .where(F.col("carrier_id").isNotNull())
        .select("carrier_id", F.lit(None).cast("string").alias("carrier_name"), "first_load_date", "last_load_date")
    )
    unknown = dict(carrier_key=-1, carrier_id="UNKNOWN", carrier_name="Unknown")
    dim = with_surrogate_key(body, "carrier_id", "carrier_key", unknown, cfg)
    return dim.select("carrier_key", "carrier_id", "carrier_name", "first_load_date", "last_load_date")


def dim_ship_to(ship_to_ref: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Delivery addresses: active copy preferred, trimmed text, copy counts."""
    best = pick_one(
        ship_to_ref, "ship_to_id", [F.when(F.col("active_flag") == "Y", 0).otherwise(1)],
        ["customer_id", "ship_to_name", "city", "state_province", "active_flag"],
    )
    body = best.select(
        "ship_to_id", "customer_id", F.trim("ship_to_name").alias("ship_to_name"), F.trim("city").alias("city"),
        F.trim("state_province").alias("state_province"), "copies",
    )
    unknown = dict(ship_to_key=-1, ship_to_id="UNKNOWN", customer_id="UNKNOWN", ship_to_name="Unknown", copies=0)
    dim = with_surrogate_key(body, "ship_to_id", "ship_to_key", unknown, cfg)
    return dim.select("ship_to_key", "ship_to_id", "customer_id", "ship_to_name", "city", "state_province", "copies")


def known(dim: DataFrame, key: str) -> DataFrame:
    """A dimension without its unknown member, for lookups."""
    return dim.where(F.col(key) != -1)


def dim_product(staged_products: DataFrame, commodities: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Products from rank-1 staged items, clean or not, with commodity keys."""
    items = staged_products.where(F.col("dup_rank") == 1).select(
        "item_id", "item_description", F.col("commodity_id").alias("commodity_id_source"), "non_produce", "is_clean"
    )
    com = known(commodities, "commodity_key").select(F.col("commodity_id").alias("_cid"), "commodity_key")
    body = items.join(com, F.col("commodity_id_source") == F.col("_cid"), "left").select(
        "item_id", "item_description", "commodity_id_source",
        F.coalesce("commodity_key", F.lit(-1)).cast("long").alias("commodity_key"),
        F.when(F.col("commodity_key").isNull(), 1).otherwise(0).cast("int").alias("commodity_defaulted"),
        "non_produce", "is_clean",
    )
    unknown = dict(product_key=-1, item_id="UNKNOWN", item_description="Unknown", commodity_id_source=None,
                   commodity_key=-1, commodity_defaulted=0, non_produce=0, is_clean=0)
    dim = with_surrogate_key(body, "item_id", "product_key", unknown, cfg)
    return dim.select("product_key", "item_id", "item_description", "commodity_id_source", "commodity_key",
                      "commodity_defaulted", "non_produce", "is_clean")


def dim_customer(staged_customers: DataFrame, statuses: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Accounts from rank-1 staged customers, clean or not, with status keys.

    The status table has four rows, so it is broadcast.
    """
    accounts = staged_customers.where(F.col("dup_rank") == 1).select(
        "customer_id", "hq_id", "customer_name", "hq_name", F.col("status").alias("status_code")
    )
    st = F.broadcast(statuses.where(F.col("status_key") != -1).select(F.col("status_code").alias("_code"), "status_key"))
    body = accounts.join(st, F.col("status_code") == F.col("_code"), "left").select(
        "customer_id", "hq_id", "customer_name", "hq_name", "status_code",
        F.coalesce("status_key", F.lit(-1)).cast("int").alias("status_key"),
        F.when(F.col("status_key").isNull(), 1).otherwise(0).cast("int").alias("status_defaulted"),
    )
    unknown = dict(customer_key=-1, customer_id="UNKNOWN", hq_id=None, customer_name="Unknown", hq_name="Unknown",
                   status_code="UNKNOWN", status_key=-1, status_defaulted=0)
    dim = with_surrogate_key(body, "customer_id", "customer_key", unknown, cfg)
    return dim.select("customer_key", "customer_id", "hq_id", "customer_name", "hq_name", "status_code",
                      "status_key", "status_defaulted")
