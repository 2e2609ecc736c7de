"""Keeping a stored warehouse up to date with newly exported sales lines and loads.

All that a line or load can change hangs on its load: duplicates of its key, the
load's delivery mode, and how its freight is shared. So an update derives only
the loads it touches again, from all their raw rows, and puts them in place of
their stored rows in the months they are or were in. Monthly tables are summed
again for those months alone. Small tables, exceptions and reports follow from
the stored ones.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crateledger.config import WarehouseConfig
from crateledger.operators import calculations as calc
from crateledger.plans.warehouse import Warehouse
from crateledger.session import new_run_dir
from crateledger.sources import exports as src
from crateledger.sources.sinks import read_table, write_table
from crateledger.sources.snapshots import Snapshots

# Tables that don't depend on sales lines and loads, in groups that follow from the ones before.
MASTERS = [
    ["ingest_contract_rules", "ingest_item_lookups", "stage_products", "stage_customers", "dim_date", "dim_customer_status",
     "dim_commodity", "dim_ship_to"],
    ["stage_contract_rules", "dim_product", "dim_customer"],
    ["fact_contract_price"],
]
# Tables with a row for each sales line or load, by the date that gives their month.
BY_LOAD = {"stage_order_lines": "ship_date", "stage_load_freight": "load_date", "promote_sales_lines": "ship_date",
           "sales_wide": "ship_date", "fact_sales_order_line": "ship_date"}
# Tables derived again from the stored ones, before and after the monthly tables.
DERIVED = [["dim_carrier"], ["fact_load_freight"], ["freight_summary_monthly", "load_utilization_monthly"]]
REPORTED = [
    ["exception_log"],
    ["rpt_executive_summary", "rpt_fob_variance_detail", "rpt_freight_performance", "rpt_exception_summary", "rpt_exception_open",
     "rpt_customer_scorecard", "rpt_load_efficiency_by_ship_to", "reconciliation_checks"],
]
PARALLEL_WRITES = 4


def _month(date: str) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("undated"))


def _months(df: DataFrame, date: str) -> set[str]:
    return {r.part for r in df.select(_month(date).alias("part")).distinct().collect()}


def _of_loads(df: DataFrame, loads: DataFrame, how: str) -> DataFrame:
    """The rows of ``df`` whose load is (``left_semi``) or isn't (``left_anti``) in ``loads``."""
    return df.join(loads.withColumnRenamed("load_id", "_load"), F.col("load_id").eqNullSafe(F.col("_load")), how)


def apply_update(spark: SparkSession, root: str, update: str, exports: dict[str, DataFrame],
                 cfg: WarehouseConfig | None = None) -> Snapshots:
    """Add the sales lines and loads of one export to the warehouse stored under ``root``.

    ``exports`` has all export tables; of ``order_lines`` and ``load_freight``
    only the rows of this ``update``, whose name (letters, digits, ``-``)
    identifies it: an update that comes again takes its own place. The first
    one builds the warehouse; master data is taken from it and not renewed
    later. Nothing changes for readers until all tables are complete.
    """
    cfg = cfg or WarehouseConfig()
    store = Snapshots(spark, root)
    first = "sales_wide" not in store.tables
    raw = {"ingest_order_lines": src.ingest_order_lines(exports["order_lines"]),
           "ingest_load_freight": src.ingest_load_freight(exports["load_freight"], cfg.keep_credit_sign)}
    touched = []
    for name, rows in raw.items():
        if update in store.tables.get(name, {}):
            touched.append(store.read(name, {update}).select("load_id"))
        store.write(name, rows, update)
        touched.append(store.read(name, {update}).select("load_id"))
    loads = touched[0]
    for more in touched[1:]:
        loads = loads.unionByName(more)
    scratch = new_run_dir(spark, "update")
    write_table(loads.distinct(), f"{scratch}/loads")
    loads = read_table(spark, f"{scratch}/loads")

    def derive(groups: list[list[str]]) -> None:
        late = {name for group in groups for name in group}
        for group in groups:
            known = {name: store.read(name) for name in store.tables if name not in late}
            with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
                list(pool.map(lambda name: store.write(name, Warehouse(spark, exports, cfg, stored=known).build(name)), group))
            late -= set(group)

    if first:
        derive(MASTERS)
    held = {name: store.read(name) for group in MASTERS for name in group}
    # The raw rows of the touched loads are found once, then read several times; the first update touches all.
    if not first:
        for name in raw:
            write_table(_of_loads(store.read(name), loads, "left_semi"), f"{scratch}/{name}")
    part = Warehouse(spark, exports, cfg, stored={
        **held, **{name: store.read(name) if first else read_table(spark, f"{scratch}/{name}") for name in raw}})
    changed: set[str] = set()
    for name, date in BY_LOAD.items():
        # Derived once, then read for its months and its rows.
        write_table(part.build(name), f"{scratch}/{name}")
        fresh = read_table(spark, f"{scratch}/{name}")
        part = part.rebind({name: fresh})
        months = _months(fresh, date)
        if not first:
            months |= _months(_of_loads(store.read(name), loads, "left_semi"), date)
            fresh = fresh.unionByName(_of_loads(store.read(name, months), loads, "left_anti"))
        store.write_parts(name, fresh, _month(date), months)
        if name == "sales_wide":
            changed = months

    derive(DERIVED)
    _write_months(store, changed, cfg)
    derive(REPORTED)
    store.commit()
    return store


def _write_months(store: Snapshots, months: set[str], cfg: WarehouseConfig) -> None:
    """Sum sales, variance and freight of the given months again."""
    month = F.format_string("%04d-%02d", "year", "month")
    lines = store.read("sales_wide", months)
    # A load's freight is shared by all its lines, those of other months too.
    sharing = _of_loads(store.read("sales_wide"), lines.select("load_id").distinct(), "left_semi")
    allocation = calc.freight_allocation(sharing, store.read("fact_load_freight"), cfg).where(month.isin(*months))
    store.write_parts("freight_allocation", allocation, month, months)
    store.write_parts("fob_variance_summary", calc.fob_variance_summary(lines, cfg), month, months)
    store.write_parts("customer_performance_monthly", calc.customer_performance_monthly(
        lines, store.read("freight_allocation", months), cfg), month, months)
