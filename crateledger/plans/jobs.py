"""Runnable jobs: each takes a session and the folder holding the exports.

Every job builds the warehouse over ``<folder>/<table>.parquet`` and returns
one DataFrame; nothing runs until the caller acts on it. Jobs that write
(exports, refreshes, streams) put their output in a fresh folder under the
cluster's shared storage (``spark.checkpoint.dir``, else the SQL warehouse
folder).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crateledger.operators import aliases, analytics, pricing, rules
from crateledger.operators import dimensions as dims
from crateledger.operators import exceptions as exc
from crateledger.operators import facts
from crateledger.operators import reports as rpt
from crateledger.operators import revenue_history
from crateledger.operators import staging as stg
from crateledger.plans import refresh
from crateledger.plans.warehouse import Warehouse
from crateledger.session import new_run_dir
from crateledger.sources import exports as src


# The open warehouse of each folder, with the export files it was built from.
_OPEN: dict[tuple[str, str], tuple[Warehouse, tuple]] = {}
_OPEN_LOCK = threading.Lock()


def _export_files(spark: SparkSession, folder: str) -> tuple:
    """A digest of the path, size and time of every export file in ``folder``; their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(folder)
    return tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse over ``folder`` for this application, storing its layer
    tables once under the shared root so that every job of the session reuses
    them instead of recomputing staging, dimensions and facts. When an export
    has changed since, a new warehouse takes its place."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"))
    with _OPEN_LOCK:
        files = _export_files(spark, folder)
        if key not in _OPEN or _OPEN[key][1] != files:
            _OPEN[key] = Warehouse.from_folder(spark, folder, store_root=new_run_dir(spark, "layers")), files
        return _OPEN[key][0]


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return open_warehouse(spark, folder)


# ---- ingest ---------------------------------------------------------------
def ingest_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).raw_sales


def ingest_legacy_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).raw_legacy_sales


def ingest_load_freight(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).raw_loads


def ingest_contract_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).raw_contracts


def derive_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return src.derive_customer_accounts(_wh(spark, folder).table("order_lines"))


def derive_item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return src.derive_item_catalog(_wh(spark, folder).table("order_lines"))


def ingest_item_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).item_lookups


# ---- staging --------------------------------------------------------------
def stage_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).staged_sales


def load_delivery_modes(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).load_modes


def stage_load_freight(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).staged_loads


def stage_contract_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).staged_contracts


def stage_products(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).staged_products


def stage_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).staged_customers


def canonicalize_names(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return stg.canonicalize_names(w.table("contract_rules"), w.table("name_aliases"))


def suggest_name_aliases(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return aliases.suggest_name_aliases(
        canonicalize_names(spark, folder), aliases.known_names(w.table("customer_master"), w.table("item_map")))


# ---- dimensions -----------------------------------------------------------
def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_date


def dim_commodity(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_commodity


def dim_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_carrier


def dim_ship_to(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_ship_to


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_product


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_customer


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    accounts = w.staged_customers.where(F.col("dup_rank") == 1)
    return dims.assign_surrogate_keys(accounts, "customer_id", "surrogate_key", w.cfg)


# ---- facts ----------------------------------------------------------------
def fact_load_freight(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_loads


def fact_load_freight_admit_suspect(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return facts.fact_load_freight_admit_suspect(w.staged_loads, w.dim_carrier)


def fact_contract_price(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_contracts


def promote_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).promoted_sales


def contract_price_match(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).sales_wide.select(
        "sales_id", "load_id", "item_id", "hq_id", "commodity_id", "match_tier", "match_label", "contract_fob",
        "no_match")


def price_variance(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).sales_wide.select(
        "sales_id", "load_id", "item_id", "actual_fob", "total_variance", "variance_per_case",
        F.col("negative_variance").alias("negative"))


def fact_sales_order_line(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_sales


def dated_contract_match(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    keyed = facts.resolve_line_keys(w.promoted_sales, w.dim_customer, w.dim_product)
    matched = pricing.match_dated_contracts(keyed, w.table("dated_rules"))
    variance = F.col("revenue") - F.col("contract_fob") * F.col("cases")
    return matched.select("sales_id", "load_id", "item_id", "match_tier", "rule_key", "contract_fob",
                          variance.alias("total_variance"))


def dated_rule_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.dated_rule_overlaps(_wh(spark, folder).table("dated_rules"))


def facts_with_ship_to(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return facts.facts_with_ship_to(w.sales_wide, w.dim_ship_to)


# ---- calculations ---------------------------------------------------------
def freight_summary_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).freight_summary


def load_utilization_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).load_utilization


def fob_variance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).variance_summary


def freight_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).allocation


def customer_performance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).customer_performance


# ---- exceptions -----------------------------------------------------------
def exc_missing_contract_pricing(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).exc_missing_contract_pricing


def exc_negative_fob_variance(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).exc_negative_fob_variance


def exc_negative_freight_margin(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).exc_negative_freight_margin


def exc_missing_mappings(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).exc_missing_mappings


def exc_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).exc_data_quality


def exc_extended(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return exc.exc_extended(w.staged_sales, w.dim_ship_to, w.table("dated_rules"), w.fact_loads, w.cfg)


def exception_log(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).exception_log


# ---- reports --------------------------------------------------------------
def rpt_executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).rpt_executive_summary


def rpt_fob_variance_detail(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).rpt_fob_variance_detail


def rpt_freight_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).rpt_freight_performance


def rpt_exception_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).rpt_exception_summary


def rpt_exception_open(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).rpt_exception_open


def rpt_customer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).rpt_customer_scorecard


def rpt_load_efficiency_by_ship_to(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).rpt_load_efficiency_by_ship_to


def ship_to_fill_profile(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return rpt.ship_to_fill_profile(w.sales_wide, w.fact_loads, w.cfg)


# ---- audits ---------------------------------------------------------------
def reconciliation_checks(spark: SparkSession, folder: str) -> DataFrame:
    checks = _wh(spark, folder).reconciliation_checks
    refresh.print_checks(checks)
    return checks


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).table_row_counts


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).quality_profile


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).orphan_keys


def grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).grain_violations


def measure_tie_outs(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).measure_tie_outs


def distribution_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).distribution_audit


def exception_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).exception_audit


# ---- rules and analyses ---------------------------------------------------
def outcome_labels(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return rules.outcome_labels(w.fact_sales, w.fact_loads)


def contract_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return rules.contract_match_rate(w.fact_sales, w.dim_customer, w.cfg)


def performance_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Customers rated by the share of their priced lines sold at or above
    contract."""
    w = _wh(spark, folder)
    rated = rules.performance_rating(w.fact_sales.where(F.col("customer_key") != -1), ["customer_key"])
    c = w.dim_customer.select(F.col("customer_key").alias("_ck"), "customer_id")
    return rated.join(c, F.col("customer_key") == F.col("_ck"), "left").select(
        "customer_key", "customer_id", "lines", "priced_lines", "on_target_lines", "on_target_share", "rating")


def period_flags(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return rules.period_flags(w.fact_sales, w.cfg)


def hq_contract_leakage_monthly(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return analytics.hq_contract_leakage_monthly(w.sales_wide, w.dim_customer, w.cfg)


def commodity_variance_fiscal(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return analytics.commodity_variance_fiscal(w.sales_wide, w.dim_commodity, w.cfg)


def top_loss_lines_monthly(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return analytics.top_loss_lines_monthly(w.sales_wide, w.dim_customer, w.cfg)


def price_per_case_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return analytics.price_per_case_quantiles(w.sales_wide, w.dim_commodity, w.cfg)


def approx_active_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_active_customers_monthly(_wh(spark, folder).staged_sales)


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return analytics.volume_forecast(w.staged_sales, w.table("item_map"), w.cfg)


def volume_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return analytics.volume_forecast_backtest(w.staged_sales, w.table("item_map"), w.cfg)


def unit_price_suspects(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unit_price_suspects(_wh(spark, folder).sales_wide)


def revenue_restatement_monthly(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return revenue_history.revenue_restatement_monthly(stg.with_date_and_revenue(w.raw_sales), w.table("order_lines"))


def unreported_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    without_ids = src.typed_order_lines(w.table("order_lines").where(~src.has_ids()))
    return revenue_history.unreported_revenue_monthly(
        stg.with_date_and_revenue(without_ids), stg.with_date_and_revenue(w.raw_sales), w.staged_sales, w.staged_products)


def exception_resolution_tracking(spark: SparkSession, folder: str, cutoff: str = "2025-11-01T00:00:00Z") -> DataFrame:
    """Exceptions now, against those from exports before ``cutoff``."""
    w = _wh(spark, folder)
    earlier = w.as_exported_before(F.lit(cutoff).cast("timestamp"), new_run_dir(spark, "layers"))
    return exc.exception_resolution_tracking(earlier.exception_log, w.exception_log)


def carrier_cost_per_pallet_monthly(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return analytics.carrier_cost_per_pallet_monthly(w.fact_loads, w.sales_wide, w.dim_carrier, w.cfg)


# ---- runs that write ------------------------------------------------------
def export_reports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the seven reports to ``out_dir``, by default a ``reports`` folder
    beside the session's stored layers; each call replaces the earlier output."""
    w = _wh(spark, folder)
    return refresh.export_reports(w, out_dir or f"{w.store_root}/reports").drop("output_path")


def publish_warehouse(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store every table of the warehouse in ``out_dir``, where later sessions
    find them by name (``Snapshots(spark, out_dir).read(name)``), and count the
    rows of each as read back. All tables are replaced together."""
    out_dir = out_dir or new_run_dir(spark, "published")
    return refresh.publish(open_warehouse(spark, folder), out_dir)


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All phases into a fresh folder, reports exported beside them; returns
    the stored tables' row counts."""
    root = new_run_dir(spark, "warehouse")
    stored = refresh.run_phases(Warehouse.from_folder(spark, folder), f"{root}/tables")
    refresh.export_reports(stored, f"{root}/reports").collect()
    return refresh.stored_summary(spark, f"{root}/tables")


def warehouse_phase_rerun(spark: SparkSession, folder: str, start_phase: int = 4) -> DataFrame:
    """A full refresh, then a restart from ``start_phase`` that reads earlier
    phases as stored and replaces every later table."""
    root = new_run_dir(spark, "warehouse")
    refresh.run_phases(Warehouse.from_folder(spark, folder), f"{root}/tables")
    refresh.run_phases(Warehouse.from_folder(spark, folder), f"{root}/tables", start_phase=start_phase)
    return refresh.stored_summary(spark, f"{root}/tables", rebuilt_from=start_phase)
