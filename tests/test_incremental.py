"""A warehouse brought up to date step by step, and tables that change together."""

import pytest
from pyspark.sql import functions as F

from crateledger.plans import jobs
from crateledger.plans.refresh import publish
from crateledger.plans.warehouse import Warehouse
from crateledger.sources.exports import read_export
from crateledger.sources.schemas import EXPORTS

from .helpers import spark_rows

CHANGED = ("order_lines", "load_freight")


def rows(df):
    return spark_rows(df, sorted(df.columns))


@pytest.fixture(scope="module")
def exports(spark, small_dir):
    return {name: read_export(spark, small_dir, name) for name in EXPORTS}


def test_publication_writes_each_layer_once(spark, small_dir, tmp_path):
    layers, out = tmp_path / "layers", str(tmp_path / "published")
    counts = publish(Warehouse.from_folder(spark, small_dir, store_root=str(layers)), out)
    written = {path.name for path in layers.iterdir()}
    assert written.isdisjoint(r.table_name for r in counts.collect()) and "sales_wide" in written


def test_reports_from_csv_equal_those_from_parquet(spark, small_dir, exports, tmp_path):
    for name, df in exports.items():
        df.select(*[F.col(c).cast("string") for c in df.columns]).write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/{name}.csv")
    from_csv = Warehouse.from_csv_folder(spark, str(tmp_path), store_root=str(tmp_path / "layers"))
    whole = jobs.open_warehouse(spark, small_dir).reports()
    for name, report in from_csv.reports().items():
        assert rows(report) == rows(whole[name]), name
