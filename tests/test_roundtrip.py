"""Exact round trips: CSV delivery of an export, and idempotent report export."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crateledger.plans import refresh
from crateledger.plans.warehouse import Warehouse
from crateledger.sources import exports

from .conftest import data_dir


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_csv_export_reads_back_like_parquet(spark):
    folder = os.path.join(data_dir(), "odd")
    for name in ("order_lines", "load_freight", "contract_rules"):
        parquet = exports.read_export(spark, folder, name)
        out = tempfile.mkdtemp(prefix="run-csv-")
        parquet.select(*[F.col(c).cast("string") for c in reversed(parquet.columns)]).write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{out}/{name}")
        back = exports.read_export_csv(spark, f"{out}/{name}", name)
        assert back.schema == parquet.schema
        assert rows(back) == rows(parquet)


def test_csv_keeps_any_text(spark, tmp_path):
    """Values made up for the test."""
    header = "kind,canonical,alias\n"
    (tmp_path / "a.csv").write_text(header + '"x, ""y""","two\r\nlines", é \n,"",\\n\n', newline="")
    (tmp_path / "b.csv").write_text(header + "K,\"\\\",'q'\n", newline="")
    got = rows(exports.read_export_csv(spark, str(tmp_path), "name_aliases"))
    assert got == rows(spark.createDataFrame(
        [('x, "y"', " é ", "two\r\nlines"), (None, "\\n", ""), ("K", "'q'", "\\")], "kind string, alias string, canonical string"))
    (tmp_path / "c.csv").write_text("alias,kind,canonical\nA,K,C\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        exports.read_export_csv(spark, str(tmp_path), "name_aliases").collect()


def test_export_reports_twice_gives_same_output(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-export-")
    runs = []
    for _ in range(2):
        wh = Warehouse.from_folder(spark, folder, store_root=tempfile.mkdtemp(prefix="run-layers-"))
        runs.append({r.report_name: r.row_count for r in refresh.export_reports(wh, out).collect()})
    first, second = runs
    assert first == second and len(first) == 7
    for name in first:
        assert spark.read.parquet(f"{out}/{name}").count() == first[name]
