"""Tables don't depend on how many tasks a group of equal keys is spread over,
on the odd tables with their repeated keys and copies."""

import os
from collections import Counter

from crateledger.config import WarehouseConfig
from crateledger.plans.warehouse import Warehouse

from .conftest import data_dir

# A bound this low spreads every repeated key.
SPLIT = WarehouseConfig(hot_group_rows=2, range_partitions=5)


def rows(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_tables_do_not_depend_on_range_partitions(spark, tmp_path):
    folder = os.path.join(data_dir(), "odd")
    plain = Warehouse.from_folder(spark, folder, store_root=str(tmp_path / "plain"))
    split = Warehouse.from_folder(spark, folder, SPLIT, store_root=str(tmp_path / "split"))
    for name in ["staged_sales", "staged_loads", "staged_contracts", "staged_products", "staged_customers",
                 "dim_customer", "dim_product", "dim_carrier", "dim_commodity", "variance_summary",
                 "rpt_fob_variance_detail", "rpt_customer_scorecard"]:
        a, b = getattr(plain, name), getattr(split, name)
        assert rows(a) == rows(b.select(*a.columns)), name
