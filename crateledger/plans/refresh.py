"""Full refresh and phase reruns of the warehouse over stored tables.

Each phase writes its tables under one root folder, replacing what was there,
and later phases read the stored tables back. Writing at layer boundaries
cuts the lineage (a report does not recompute staging) and lets a run resume
from any phase: earlier phases are read as last stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crateledger.plans.warehouse import STORED_LAYERS, Warehouse
from crateledger.sources.sinks import read_table, write_table
from crateledger.sources.snapshots import Snapshots

# Phases of a run and the tables each one writes, in order.
PHASES: list[tuple[str, list[str]]] = [
    ("raw", ["ingest_order_lines", "ingest_load_freight", "ingest_contract_rules", "ingest_item_lookups"]),
    ("staging", ["stage_order_lines", "stage_load_freight", "stage_contract_rules", "stage_products",
                 "stage_customers"]),
    ("dimensions", ["dim_date", "dim_customer_status", "dim_commodity", "dim_carrier", "dim_ship_to", "dim_product",
                    "dim_customer"]),
    ("facts", ["promote_sales_lines", "sales_wide", "fact_load_freight", "fact_contract_price",
               "fact_sales_order_line"]),
    ("calculations", ["freight_summary_monthly", "load_utilization_monthly", "fob_variance_summary",
                      "freight_allocation", "customer_performance_monthly"]),
    ("exceptions", ["exception_log"]),
    ("reports", ["rpt_executive_summary", "rpt_fob_variance_detail", "rpt_freight_performance",
                 "rpt_exception_summary", "rpt_exception_open", "rpt_customer_scorecard",
                 "rpt_load_efficiency_by_ship_to"]),
    ("reconciliation", ["reconciliation_checks"]),
]


# Layers that a warehouse stores when first used and that are published.
PUBLISHED_LAYERS = STORED_LAYERS.intersection(name for phase, names in PHASES[:6] for name in names) - {"freight_allocation", "sales_wide"}

# Tables that read another table of their own phase.
AFTER = {
    "dim_product": "dim_commodity", "dim_customer": "dim_customer_status", "sales_wide": "promote_sales_lines",
    "fact_sales_order_line": "sales_wide", "customer_performance_monthly": "freight_allocation",
}


def _in_dependency_order(names: list[str]) -> list[list[str]]:
    """``names`` in groups, each table in a later group than the one it reads."""
    depth: dict[str, int] = {}
    for name in names:
        depth[name] = depth[AFTER[name]] + 1 if AFTER.get(name) in depth else 0
    return [[n for n in names if depth[n] == d] for d in range(max(depth.values()) + 1)]


def print_checks(checks: DataFrame) -> None:
    """Print the few reconciliation rows to the run's log."""
    for row in checks.collect():
        print(f"reconciliation {row.check_name}: {row.input_count} vs {row.output_count} -> {row.status}", flush=True)


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def run_phases(wh: Warehouse, root: str, start_phase: int = 1, parallel_writes: int = 4) -> Warehouse:
    """Build phases ``start_phase``.. (1-based) into ``root``.

    Tables of earlier phases are read from ``root`` as last stored. Every
    table of a rebuilt phase, and of all later ones, is replaced. A phase's
    tables are written in groups: those of a group do not depend on each other
    and are written by up to ``parallel_writes`` concurrent Spark jobs; the
    next group reads them as stored, so no table is computed twice. Returns
    the warehouse bound to the stored tables.
    """
    spark = wh.spark
    stored: dict[str, DataFrame] = {}
    for number, (_, names) in enumerate(PHASES, start=1):
        if number < start_phase:
            for name in names:
                stored[name] = read_table(spark, _path(root, name))
            continue
        for group in _in_dependency_order(names):
            current = wh.rebind(stored)
            frames = {name: current.build(name) for name in group}
            with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
                list(pool.map(lambda item: write_table(item[1], _path(root, item[0])), frames.items()))
            for name in group:
                stored[name] = read_table(spark, _path(root, name))
        if names == ["reconciliation_checks"]:
            print_checks(stored[names[0]])
    return wh.rebind(stored)


def stored_summary(spark: SparkSession, root: str, rebuilt_from: int = 1) -> DataFrame:
    """Row counts of every stored table, read back from ``root``."""
    parts = []
    for number, (phase, names) in enumerate(PHASES, start=1):
        for name in names:
            parts.append(spark.read.parquet(_path(root, name)).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                         .select(F.lit(number).alias("phase_number"), F.lit(phase).alias("phase"),
                                 F.lit(name).alias("table_name"), "row_count",
                                 F.lit(int(number >= rebuilt_from)).alias("rebuilt")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def export_reports(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write the seven reports as Parquet folders under ``out_dir``, replacing
    earlier output, and count each as read back."""
    spark = wh.spark
    parts = []
    reports = wh.reports()
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda item: write_table(item[1], _path(out_dir, item[0])), reports.items()))
    for name in reports:
        path = _path(out_dir, name)
        parts.append(read_table(spark, path).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                     .select(F.lit(name).alias("report_name"), "row_count", F.lit(path).alias("output_path")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def publish(wh: Warehouse, out_dir: str, parallel_writes: int = 4) -> DataFrame:
    """Store every layer table under ``out_dir`` as one new version: its name,
    rows as read back and place. Layers that ``wh`` has not stored yet are
    written only there; it doesn't read them from there later."""
    store = Snapshots(wh.spark, out_dir)
    building = wh.storing_at({name: store.place(name) for name in PUBLISHED_LAYERS})
    tables = building.layer_tables()
    for name in building.places:
        store.add(name)
    others = [(name, df) for name, df in tables.items() if name not in building.places]
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        list(pool.map(lambda item: store.write(*item), others))
    store.commit()
    return reduce(lambda a, b: a.unionByName(b), [
        store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(store.paths(name)[0]).alias("table_path")) for name in tables])
