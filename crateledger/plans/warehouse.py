"""The warehouse as a lazily built graph of DataFrames.

:class:`Warehouse` holds the raw exports and derives each layer on first use,
memoising the DataFrame (not its data), so every table is defined once and
downstream jobs share one definition. Nothing runs until an action; Catalyst
sees the whole lineage of a report and prunes columns and pushes filters all
the way to the Parquet scans.

With a ``store_root``, the layers of ``STORED_LAYERS`` are written to shared
storage on first use and read back, which cuts the lineage that reports would
otherwise recompute.
"""

from __future__ import annotations

import threading
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crateledger.config import WarehouseConfig
from crateledger.operators import audit
from crateledger.operators import calculations as calc
from crateledger.operators import dimensions as dims
from crateledger.operators import exceptions as exc
from crateledger.operators import facts
from crateledger.operators import reports as rpt
from crateledger.operators import staging as stg
from crateledger.functions.text import key_text
from crateledger.sources import exports as src
from crateledger.sources.schemas import EXPORTS
from crateledger.sources.sinks import read_table, write_table


# Layer boundaries written once when the warehouse stores its layers: the raw
# and staging tables, dimensions, facts, monthly calculations and exception log.
STORED_LAYERS = frozenset({
    "ingest_order_lines", "ingest_legacy_order_lines", "ingest_load_freight", "ingest_contract_rules",
    "raw_item_map", "raw_excluded_items",
    "stage_order_lines", "stage_load_freight", "stage_contract_rules", "stage_products", "stage_customers",
    "dim_commodity", "dim_carrier", "dim_ship_to", "dim_product", "dim_customer",
    "sales_wide", "fact_sales_order_line", "fact_load_freight",
    "freight_summary_monthly", "load_utilization_monthly", "fob_variance_summary", "freight_allocation",
    "customer_performance_monthly", "exception_log", "reconciliation_checks",
})


# Layers that follow from the master data and contracts alone.
MASTER_LAYERS = ["stage_contract_rules", "stage_products", "stage_customers", "dim_commodity", "dim_product", "dim_customer"]


# Layer table names and the attribute of :class:`Warehouse` that builds them.
TABLE_ATTRIBUTES = {
    "ingest_item_lookups": "item_lookups", "ingest_order_lines": "raw_sales", "ingest_load_freight": "raw_loads", "ingest_contract_rules": "raw_contracts",
    "stage_order_lines": "staged_sales", "stage_load_freight": "staged_loads",
    "stage_contract_rules": "staged_contracts", "stage_products": "staged_products",
    "stage_customers": "staged_customers", "promote_sales_lines": "promoted_sales",
    "fact_load_freight": "fact_loads", "fact_contract_price": "fact_contracts",
    "fact_sales_order_line": "fact_sales", "freight_summary_monthly": "freight_summary",
    "load_utilization_monthly": "load_utilization", "fob_variance_summary": "variance_summary",
    "freight_allocation": "allocation", "customer_performance_monthly": "customer_performance",
}


class Warehouse:
    """All layers over one set of exports."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], cfg: WarehouseConfig | None = None,
                 stored: dict[str, DataFrame] | None = None, store_root: str | None = None,
                 places: dict[str, str] | None = None):
        self.spark = spark
        self.tables = tables if isinstance(tables, _LazyTables) else dict(tables)
        self.cfg = cfg or WarehouseConfig()
        # Layer tables already stored elsewhere; they replace their definition.
        self._overrides: dict[str, DataFrame] = dict(stored or {})
        # When set, layer boundaries are written here on first use and read
        # back, so each layer is computed once and lineage stays short.
        self.store_root = store_root.rstrip("/") if store_root else None
        # Folders of layers that are stored elsewhere than below the root.
        self.places = dict(places or {})
        # Jobs may share one warehouse from several threads; a layer is
        # defined and stored once.
        self._lock = threading.RLock()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, cfg: WarehouseConfig | None = None,
                    store_root: str | None = None) -> "Warehouse":
        """Exports read as ``<folder>/<name>.parquet``, each only when used."""
        return cls(spark, _LazyTables(spark, folder), cfg, store_root=store_root)

    @classmethod
    def from_csv_folder(cls, spark: SparkSession, folder: str, cfg: WarehouseConfig | None = None,
                        store_root: str | None = None) -> "Warehouse":
        """Exports read from the CSV files at ``<folder>/<name>.csv``."""
        return cls(spark, _LazyTables(spark, folder, csv=True), cfg, store_root=store_root)

    def as_exported_before(self, cutoff: Column, store_root: str) -> "Warehouse":
        """The warehouse as it was when only sales lines and loads exported
        before ``cutoff`` had arrived; other exports, and the layers that only
        follow from those, are the same."""
        names = {"order_lines", "load_freight"}
        tables = {name: self.table(name) for name in EXPORTS}
        tables.update({name: self.table(name).where(F.col("exported_at") < cutoff) for name in names})
        stored = {name: self.build(name) for name in MASTER_LAYERS}
        stored.update({name: self.build(name).where(F.col("exported_at") < cutoff)
                       for name in ("ingest_order_lines", "ingest_load_freight")})
        return Warehouse(self.spark, tables, self.cfg, stored, store_root)

    def table(self, name: str) -> DataFrame:
        return self.tables[name]

    def _get(self, name: str, build):
        with self._lock:
            if name in self._overrides:
                return self._overrides[name]
            df = build()
            path = self.places.get(name)
            if path is None and self.store_root and name in STORED_LAYERS:
                path = f"{self.store_root}/{name}"
            if path:
                write_table(df, path)
                df = read_table(self.spark, path)
                self._overrides[name] = df
            return df

    # ---- raw layer -------------------------------------------------------
    @cached_property
    def raw_sales(self) -> DataFrame:
        return self._get("ingest_order_lines", lambda: src.ingest_order_lines(self.table("order_lines")))

    @cached_property
    def raw_legacy_sales(self) -> DataFrame:
        return self._get("ingest_legacy_order_lines", lambda: src.ingest_legacy_order_lines(self.table("legacy_order_lines")))

    @cached_property
    def raw_loads(self) -> DataFrame:
        return self._get("ingest_load_freight", lambda: src.ingest_load_freight(self.table("load_freight"), self.cfg.keep_credit_sign))

    @cached_property
    def raw_contracts(self) -> DataFrame:
        return self._get("ingest_contract_rules", lambda: src.ingest_contract_rules(self.table("contract_rules"), self.cfg.keep_credit_sign))

    @cached_property
    def item_lookups(self) -> DataFrame:
        return self._get("ingest_item_lookups", lambda: src.ingest_item_lookups(
            self._get("raw_item_map", lambda: self.table("item_map")),
            self._get("raw_excluded_items", lambda: self.table("excluded_items"))))

    # ---- staging ---------------------------------------------------------
    @cached_property
    def load_modes(self) -> DataFrame:
        return stg.load_delivery_modes(self.raw_sales)

    @cached_property
    def staged_sales(self) -> DataFrame:
        return self._get("stage_order_lines", lambda: stg.stage_order_lines(self.raw_sales, self.cfg))

    @cached_property
    def staged_loads(self) -> DataFrame:
        return self._get("stage_load_freight", lambda: stg.stage_load_freight(self.raw_loads, self.load_modes, self.cfg))

    @cached_property
    def staged_contracts(self) -> DataFrame:
        return self._get(
            "stage_contract_rules",
            lambda: stg.stage_contract_rules(self.raw_contracts, self.table("name_aliases"), self.cfg),
        )

    @cached_property
    def staged_products(self) -> DataFrame:
        return self._get(
            "stage_products",
            lambda: stg.stage_products(
                self.table("product_master"), self.table("item_map"), self.table("excluded_items"), self.cfg
            ),
        )

    @cached_property
    def staged_customers(self) -> DataFrame:
        return self._get("stage_customers", lambda: stg.stage_customers(self.table("customer_master"), self.cfg))

    # ---- dimensions ------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: dims.dim_date(self.spark, self.cfg))

    @cached_property
    def dim_customer_status(self) -> DataFrame:
        return self._get("dim_customer_status", lambda: dims.dim_customer_status(self.spark))

    @cached_property
    def dim_commodity(self) -> DataFrame:
        return self._get("dim_commodity", lambda: dims.dim_commodity(self.table("commodity_ref"), self.cfg))

    @cached_property
    def dim_carrier(self) -> DataFrame:
        return self._get("dim_carrier", lambda: dims.dim_carrier(self.staged_loads, self.cfg))

    @cached_property
    def dim_ship_to(self) -> DataFrame:
        return self._get("dim_ship_to", lambda: dims.dim_ship_to(self.table("ship_to_ref"), self.cfg))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: dims.dim_product(self.staged_products, self.dim_commodity, self.cfg))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._get(
            "dim_customer", lambda: dims.dim_customer(self.staged_customers, self.dim_customer_status, self.cfg)
        )

    # ---- facts -----------------------------------------------------------
    @cached_property
    def promoted_sales(self) -> DataFrame:
        return self._get("promote_sales_lines", lambda: facts.promote_sales_lines(self.staged_sales, self.staged_products))

    @cached_property
    def sales_wide(self) -> DataFrame:
        return self._get(
            "sales_wide",
            lambda: facts.sales_fact_wide(self.promoted_sales, self.dim_customer, self.dim_product, self.staged_contracts),
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._get("fact_sales_order_line", lambda: facts.fact_sales_order_line(self.sales_wide))

    @cached_property
    def fact_loads(self) -> DataFrame:
        return self._get("fact_load_freight", lambda: facts.fact_load_freight(self.staged_loads, self.dim_carrier))

    @cached_property
    def fact_contracts(self) -> DataFrame:
        return self._get(
            "fact_contract_price",
            lambda: facts.fact_contract_price(self.staged_contracts, self.dim_customer, self.dim_commodity),
        )

    # ---- calculations ----------------------------------------------------
    @cached_property
    def freight_summary(self) -> DataFrame:
        return self._get("freight_summary_monthly", lambda: calc.freight_summary_monthly(self.fact_loads, self.cfg))

    @cached_property
    def load_utilization(self) -> DataFrame:
        return self._get("load_utilization_monthly", lambda: calc.load_utilization_monthly(self.fact_loads, self.cfg))

    @cached_property
    def variance_summary(self) -> DataFrame:
        return self._get("fob_variance_summary", lambda: calc.fob_variance_summary(self.sales_wide, self.cfg))

    @cached_property
    def allocation(self) -> DataFrame:
        return self._get("freight_allocation", lambda: calc.freight_allocation(self.sales_wide, self.fact_loads, self.cfg))

    @cached_property
    def customer_performance(self) -> DataFrame:
        return self._get(
            "customer_performance_monthly",
            lambda: calc.customer_performance_monthly(self.sales_wide, self.allocation, self.cfg),
        )

    # ---- exceptions ------------------------------------------------------
    @cached_property
    def exc_missing_contract_pricing(self) -> DataFrame:
        return exc.exc_missing_contract_pricing(self.sales_wide, self.dim_customer)

    @cached_property
    def exc_negative_fob_variance(self) -> DataFrame:
        return exc.exc_negative_fob_variance(self.sales_wide, self.dim_customer, self.cfg)

    @cached_property
    def exc_negative_freight_margin(self) -> DataFrame:
        return exc.exc_negative_freight_margin(self.fact_loads, self.dim_carrier, self.cfg)

    @cached_property
    def exc_missing_mappings(self) -> DataFrame:
        return exc.exc_missing_mappings(self.staged_products, self.staged_sales, self.dim_customer)

    @cached_property
    def exc_data_quality(self) -> DataFrame:
        return exc.exc_data_quality(self.staged_sales, self.staged_loads, self.staged_contracts)

    @cached_property
    def exception_log(self) -> DataFrame:
        return self._get("exception_log", lambda: exc.exception_log(
            self.exc_missing_contract_pricing, self.exc_negative_fob_variance, self.exc_negative_freight_margin,
            self.exc_missing_mappings, self.exc_data_quality))

    # ---- reports ---------------------------------------------------------
    @cached_property
    def rpt_executive_summary(self) -> DataFrame:
        return self._get("rpt_executive_summary", lambda: rpt.rpt_executive_summary(self.customer_performance, self.freight_summary, self.load_utilization))

    @cached_property
    def rpt_fob_variance_detail(self) -> DataFrame:
        return self._get("rpt_fob_variance_detail", lambda: rpt.rpt_fob_variance_detail(self.variance_summary, self.dim_customer, self.dim_product,
                                           self.dim_commodity, self.cfg))

    @cached_property
    def rpt_freight_performance(self) -> DataFrame:
        return self._get("rpt_freight_performance", lambda: rpt.rpt_freight_performance(self.freight_summary, self.load_utilization, self.dim_carrier, self.cfg))

    @cached_property
    def rpt_exception_summary(self) -> DataFrame:
        return self._get("rpt_exception_summary", lambda: rpt.rpt_exception_summary(self.exception_log))

    @cached_property
    def rpt_exception_open(self) -> DataFrame:
        return self._get("rpt_exception_open", lambda: rpt.rpt_exception_open(self.exception_log))

    @cached_property
    def rpt_customer_scorecard(self) -> DataFrame:
        return self._get("rpt_customer_scorecard", lambda: rpt.rpt_customer_scorecard(self.customer_performance, self.exception_log, self.dim_customer, self.cfg))

    @cached_property
    def rpt_load_efficiency_by_ship_to(self) -> DataFrame:
        return self._get("rpt_load_efficiency_by_ship_to", lambda: rpt.rpt_load_efficiency_by_ship_to(self.sales_wide, self.fact_loads, self.cfg))

    def reports(self) -> dict[str, DataFrame]:
        """The seven reports by name."""
        return {
            "rpt_executive_summary": self.rpt_executive_summary,
            "rpt_fob_variance_detail": self.rpt_fob_variance_detail,
            "rpt_freight_performance": self.rpt_freight_performance,
            "rpt_exception_summary": self.rpt_exception_summary,
            "rpt_exception_open": self.rpt_exception_open,
            "rpt_customer_scorecard": self.rpt_customer_scorecard,
            "rpt_load_efficiency_by_ship_to": self.rpt_load_efficiency_by_ship_to,
        }

    # ---- audits ----------------------------------------------------------
    def dimensions(self) -> dict[str, tuple[DataFrame, str]]:
        return {
            "dim_date": (self.dim_date, "date_key"),
            "dim_customer_status": (self.dim_customer_status, "status_key"),
            "dim_commodity": (self.dim_commodity, "commodity_key"),
            "dim_carrier": (self.dim_carrier, "carrier_key"),
            "dim_ship_to": (self.dim_ship_to, "ship_to_key"),
            "dim_product": (self.dim_product, "product_key"),
            "dim_customer": (self.dim_customer, "customer_key"),
        }

    def staged(self) -> dict[str, DataFrame]:
        return {
            "stage_order_lines": self.staged_sales,
            "stage_load_freight": self.staged_loads,
            "stage_contract_rules": self.staged_contracts,
            "stage_products": self.staged_products,
            "stage_customers": self.staged_customers,
        }

    def layer_tables(self) -> dict[str, DataFrame]:
        """Every produced table by name, in build order."""
        out = {
            "ingest_order_lines": self.raw_sales,
            "ingest_load_freight": self.raw_loads,
            "ingest_contract_rules": self.raw_contracts,
            "ingest_item_lookups": self.item_lookups,
        }
        out.update(self.staged())
        out.update({k: v for k, (v, _) in self.dimensions().items()})
        out.update({
            "fact_load_freight": self.fact_loads,
            "fact_contract_price": self.fact_contracts,
            "fact_sales_order_line": self.fact_sales,
            "freight_summary_monthly": self.freight_summary,
            "load_utilization_monthly": self.load_utilization,
            "fob_variance_summary": self.variance_summary,
            "customer_performance_monthly": self.customer_performance,
            "exception_log": self.exception_log,
        })
        out.update(self.reports())
        return out

    @cached_property
    def reconciliation_checks(self) -> DataFrame:
        return self._get("reconciliation_checks", lambda: audit.reconciliation_checks(
            self.raw_sales, self.staged_sales, self.raw_loads, self.staged_loads, self.promoted_sales,
            self.fact_sales, self.fact_loads, list(self.dimensions().values()), self.variance_summary,
            self.exception_log, self.cfg.reconcile_loads_like_fact))

    @cached_property
    def table_row_counts(self) -> DataFrame:
        return audit.table_row_counts(self.layer_tables(), {k: key for k, (_, key) in self.dimensions().items()})

    @cached_property
    def quality_profile(self) -> DataFrame:
        return audit.quality_profile(self.staged())

    @cached_property
    def orphan_keys(self) -> DataFrame:
        return audit.orphan_keys(self.staged_sales, self.staged_products, self.dim_customer, self.dim_product,
                                 self.dim_commodity, self.cfg)

    @cached_property
    def grain_violations(self) -> DataFrame:
        return audit.grain_violations({
            "stage_order_lines": (self.staged_sales, key_text("sales_id", "load_id", "item_id")),
            "stage_load_freight": (self.staged_loads, F.col("load_id")),
            "stage_contract_rules": (self.staged_contracts, F.col("rule_key")),
            "stage_products": (self.staged_products, F.col("item_id")),
            "stage_customers": (self.staged_customers, F.col("customer_id")),
            "dim_date": (self.dim_date, F.col("date_key")),
        })

    @cached_property
    def measure_tie_outs(self) -> DataFrame:
        return audit.measure_tie_outs(self.fact_sales, self.variance_summary, self.fact_loads, self.freight_summary,
                                      self.allocation)

    @cached_property
    def distribution_audit(self) -> DataFrame:
        return audit.distribution_audit(self.fact_sales, self.staged_loads, self.dim_customer, self.staged_products,
                                        self.dim_commodity, self.dim_date, self.staged_contracts)

    @cached_property
    def exception_audit(self) -> DataFrame:
        return audit.exception_audit(self.exception_log, self.exc_missing_contract_pricing, self.cfg)

    def build(self, name: str) -> DataFrame:
        """One layer table by its name, building only what it depends on."""
        return getattr(self, TABLE_ATTRIBUTES.get(name, name))

    def storing_at(self, places: dict[str, str]) -> "Warehouse":
        """This warehouse, but with the named layers that aren't stored yet written to ``places``."""
        with self._lock:
            stored = dict(self._overrides)
        return Warehouse(self.spark, self.tables, self.cfg, stored, self.store_root,
                         {name: path for name, path in places.items() if name not in stored})

    def rebind(self, stored: dict[str, DataFrame]) -> "Warehouse":
        """A warehouse over the same exports whose named layers are read from
        ``stored`` instead of being derived again."""
        return Warehouse(self.spark, self.tables, self.cfg, {**self._overrides, **stored}, self.store_root)


class _LazyTables(dict):
    """Export tables read on first access, so a job scans only what it uses."""

    def __init__(self, spark: SparkSession, folder: str, csv: bool = False):
        super().__init__()
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._csv = csv

    def __missing__(self, name: str) -> DataFrame:
        df = (src.read_export_csv(self._spark, f"{self._folder}/{name}.csv", name) if self._csv
              else src.read_export(self._spark, self._folder, name))
        self[name] = df
        return df
