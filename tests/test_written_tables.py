"""Steps that leave something behind: stored raw tables, replaced reports, printed checks."""

import glob
import os

from pyspark.sql import functions as F

from crateledger.functions.dates import serial_to_date
from crateledger.plans import jobs


def test_ingest_jobs_store_their_tables(spark, small_dir):
    root = jobs.open_warehouse(spark, small_dir).store_root
    for job, tables in [
        (jobs.ingest_order_lines, ["ingest_order_lines"]), (jobs.ingest_load_freight, ["ingest_load_freight"]),
        (jobs.ingest_contract_rules, ["ingest_contract_rules"]),
        (jobs.ingest_legacy_order_lines, ["ingest_legacy_order_lines"]),
        (jobs.ingest_item_lookups, ["raw_item_map", "raw_excluded_items"]),
        (jobs.fact_sales_order_line, ["fact_sales_order_line"]),
    ]:
        rows = job(spark, small_dir).count()
        assert rows == sum(spark.read.parquet(f"{root}/{t}").count() for t in tables), tables


def test_reports_land_where_asked_and_are_replaced(spark, small_dir, tmp_path):
    out = str(tmp_path / "reports")
    first = jobs.export_reports(spark, small_dir, out).orderBy("report_name").collect()
    files = set(glob.glob(f"{out}/*/*.parquet"))
    assert jobs.export_reports(spark, small_dir, out).orderBy("report_name").collect() == first
    assert len(os.listdir(out)) == 7 and files.isdisjoint(glob.glob(f"{out}/*/*.parquet"))


def test_reconciliation_prints_its_rows(spark, small_dir, capsys):
    rows = jobs.reconciliation_checks(spark, small_dir).collect()
    printed = capsys.readouterr().out
    assert len(rows) == 8 and all(f"reconciliation {r.check_name}: " in printed for r in rows)


def test_unusable_day_serials_give_null(spark):
    df = spark.createDataFrame([("NaN",), ("1e12",), ("#VALUE!",), (None,), ("45000.5",)], "s string")
    got = [r[0] for r in df.select(serial_to_date(F.col("s")).cast("string")).collect()]
    assert got[:4] == [None] * 4 and got[4] == "2023-03-15"
