"""Exceptions and the reports on them, against expected rows.

Every row in this module is made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from crateledger.config import WarehouseConfig
from crateledger.functions import ranking
from crateledger.operators import exceptions as exc
from crateledger.operators import reports as rpt

CFG = WarehouseConfig()
DAY = dt.date(2025, 3, 4)


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(
        [(-1, "UNKNOWN", "CONTRACT"), (1, "C1", "CONTRACT"), (2, "C2", "OPENMARKET")],
        "customer_key long, customer_id string, status_code string")


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_missing_contract_pricing_concerns_contract_customers(spark, customers):
    lines = spark.createDataFrame(
        [("s1", "l", "i", 1, 1), ("matched", "l", "i", 1, 0), ("open market", "l", "i", 2, 1), ("unknown", "l", "i", -1, 1)],
        "sales_id string, load_id string, item_id string, customer_key long, no_match int")
    assert [tuple(r) for r in exc.exc_missing_contract_pricing(lines, customers).collect()] == [
        ("s1", "l", "i", "C1", "MISSING_CONTRACT_PRICING", "HIGH")]


def test_lines_below_contract_are_banded(spark, customers):
    rows = [("a", 1, 1, DAY, D("-100")), ("b", 2, 1, DAY, D("-100.01")), ("c", 1, 1, DAY, D("-1000")),
            ("d", 1, 1, DAY, D("-1000.01")), ("e", 1, 1, dt.date(2030, 12, 31), D("-10000.01")),
            ("above", 1, 0, DAY, D("5")), ("unknown", -1, 1, DAY, D("-5")), ("undated", 1, 1, None, D("-5")),
            ("late", 1, 1, dt.date(2031, 1, 1), D("-5"))]
    lines = spark.createDataFrame(
        [(s, "l", "i", *rest) for s, *rest in rows],
        "sales_id string, load_id string, item_id string, customer_key long, negative_variance int, ship_date date, "
        "total_variance decimal(38,10)")
    assert values(exc.exc_negative_fob_variance(lines, customers, CFG), "sales_id", "customer_id", "impact", "band") == [
        ("a", "C1", D("-100"), "Low"), ("b", "C2", D("-100.01"), "Medium"), ("c", "C1", D("-1000"), "Medium"),
        ("d", "C1", D("-1000.01"), "High"), ("e", "C1", D("-10000.01"), "Critical")]


def test_missing_mappings_repeat_for_every_row(spark, customers):
    items = spark.createDataFrame([("i1", None), ("i1", None), ("i2", "apples")], "item_id string, commodity_id string")
    lines = spark.createDataFrame(
        [("s1", "C1"), ("s2", "c1"), ("s3", "UNKNOWN"), ("s4", None), ("s2", "c1")], "sales_id string, ship_to string")
    got = exc.exc_missing_mappings(items, lines, customers)
    assert values(got, "exception_type", "severity", "entity_id", "sales_id") == [
        ("MISSING_COMMODITY_MAPPING", "MEDIUM", "i1", None)] * 2 + [
        ("MISSING_CUSTOMER_MAPPING", "HIGH", "UNKNOWN", "s3"), *[("MISSING_CUSTOMER_MAPPING", "HIGH", "c1", "s2")] * 2]


def test_data_quality_gives_a_row_for_each_broken_rule(spark):
    lines = spark.createDataFrame(
        [("s1", "l1", "i", 1, 2, 1), ("s1", "l1", "i", 2, 2, 0), ("s2", None, "i", 1, 1, 0), ("fine", "l1", "i", 1, 1, 0)],
        "sales_id string, load_id string, item_id string, dup_rank int, dup_count long, f_qty int")
    loads = spark.createDataFrame([("l1", 1, 3), ("l2", 1, 1)], "load_id string, dup_rank int, dup_count long")
    rules = spark.createDataFrame([("r1", 2, 2), ("r2", 1, 1)], "rule_key string, dup_rank int, dup_count long")
    got = exc.exc_data_quality(lines, loads, rules)
    assert values(got, "exception_type", "entity_id", "dup_rank", "dup_count", "severity") == [
        ("DUPLICATE_CONTRACT_KEY", "r1", 2, 2, "HIGH"), ("DUPLICATE_LOAD_ID", "l1", 1, 3, "HIGH"),
        ("DUPLICATE_SALES_LINE_KEY", "s1|l1|i", 1, 2, "HIGH"), ("DUPLICATE_SALES_LINE_KEY", "s1|l1|i", 2, 2, "HIGH"),
        ("INVALID_QUANTITY", "s1|l1|i", 1, 2, "HIGH"), ("MISSING_LOAD_ID", "s2|NULL|i", 1, 1, "HIGH")]


LOG = ("exception_id string, exception_type string, severity string, owner string, primary_id string, "
       "secondary_id string, impact decimal(38,10), status string")


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(
        [("1", "A", "HIGH", "o", "p2", "x", D("-5"), "OPEN"), ("2", "A", "HIGH", "o", "p1", None, D("-5"), "OPEN"),
         ("3", "B", "HIGH", "o", "p3", None, None, "OPEN"), ("4", "C", "MEDIUM", "o", "p4", None, None, "OPEN"),
         ("5", "C", "MEDIUM", "o", "p4", None, None, "OPEN"), ("6", "C", "MEDIUM", "o", "p4", None, None, "OPEN"),
         ("7", "A", "HIGH", "o", "p5", None, D("-900"), "CLOSED")], LOG)


def test_exception_summary_counts_and_sums(log):
    got = [tuple(r) for r in rpt.rpt_exception_summary(log.where("status = 'OPEN'")).collect()]
    assert got == [("A", "HIGH", "o", "OPEN", 2, D("-10"), D("-5"), D("-5"), 2, 0),
                   ("B", "HIGH", "o", "OPEN", 1, D("0"), D("0"), D("0"), 0, 1),
                   ("C", "MEDIUM", "o", "OPEN", 3, D("0"), D("0"), D("0"), 0, 3)]


def test_open_exceptions_start_with_the_largest_loss(log):
    assert [r.exception_id for r in rpt.rpt_exception_open(log).collect()] == ["2", "1", "3"]


def test_tracking_sees_new_open_and_resolved_exceptions(spark, log):
    earlier = log.where("exception_id in ('1', '3')")
    now = log.where("exception_id in ('1', '2')")
    got = exc.exception_resolution_tracking(earlier, now.unionByName(log.where("exception_id = '1'")))
    assert values(got, "exception_id", "status", "is_new", "rows_before", "rows_now", "impact_before", "impact_now") == [
        ("1", "OPEN", 0, 1, 2, D("-5"), D("-10")), ("2", "OPEN", 1, 0, 1, None, D("-5")),
        ("3", "RESOLVED", 0, 1, 0, None, None)]


def test_long_logs_are_sorted_and_summed_in_pieces_of_limited_length(spark, log, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 50)
    many = log.where("exception_id = '1'").crossJoin(spark.range(1000)).withColumn("exception_id", F.col("id").cast("string")).drop("id")
    for result in (rpt.rpt_exception_open(many), exc.exception_resolution_tracking(many.where("exception_id < '5'"), many)):
        pieces = result.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in pieces) == 1000 and max(r["count"] for r in pieces) < 200


def test_exceptions_without_an_id_are_one_row(spark):
    # Made-up rows: the ID of a repeated load without a number is null.
    log = spark.createDataFrame([(None, "B", "HIGH", "o", None, None, None, "OPEN"), (None, "A", "HIGH", "p", None, None, D("-1"), "OPEN")], LOG)
    got = exc.exception_resolution_tracking(log.where("exception_type = 'B'"), log)
    assert values(got, "exception_id", "exception_type", "owner", "rows_before", "rows_now") == [(None, "A", "o", 1, 2)]


def test_carriers_are_rated_by_margin_and_fill(spark):
    rows = [(1, -0.01, 0.9, "Negative"), (2, 0.15, 0.80, "Strong"), (3, 0.15, 0.79, "Adequate"), (4, 0.05, 0.65, "Adequate"),
            (5, 0.05, 0.64, "At_Risk"), (6, 0.04, 0.9, "At_Risk"), (7, None, 0.9, "At_Risk"), (8, 0.5, None, "At_Risk")]
    freight = spark.createDataFrame([(k, 2025, 1, m) for k, m, _, _ in rows], "carrier_key long, year int, month int, margin_pct double")
    # The last carrier's fill is known for another month only.
    fill = spark.createDataFrame([(k, 2025, 1 if u else 2, u or 0.9) for k, _, u, _ in rows],
                                 "carrier_key long, year int, month int, utilization_rate double")
    carriers = spark.createDataFrame([(k, f"c{k}") for k, *_ in rows], "carrier_key long, carrier_id string")
    got = rpt.rpt_freight_performance(freight, fill, carriers, CFG)
    assert values(got, "carrier_key", "carrier_id", "tier") == [(k, f"c{k}", tier) for k, _, _, tier in rows]
