"""Business rules on small frames built here, including odd rows.

Every row in this module is made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crateledger.config import WarehouseConfig
from crateledger.operators import calculations as calc
from crateledger.operators import exceptions as exc
from crateledger.operators import pricing, staging
from crateledger.operators.facts import price_variance
from crateledger.sources import exports

CFG = WarehouseConfig()


def test_money_text_cleaning(spark):
    texts = ["$1,250.50", " 980.10 ", "(120.00)", "-5", "n/a", "TBD", "1.2.3", "", None]
    df = spark.createDataFrame([(t, t) for t in texts], "shipping_charged string, shipping_cost string")
    df = df.select("*", *[F.lit(None).cast(t).alias(n) for n, t in [
        ("load_id", "string"), ("carrier_name", "string"), ("warehouse", "string"), ("ship_date", "string"),
        ("pallets", "decimal(10,2)"), ("batch_id", "string"), ("exported_at", "timestamp")]])
    got = [r.shipping_charged for r in exports.ingest_load_freight(df).collect()]
    assert got == [Decimal("1250.5"), Decimal("980.1"), Decimal("120"), Decimal("5"), None, None, None, None, None]


def _order_lines(spark, rows):
    cols = ["sales_id", "load_id", "ship_to", "hq_name", "program_status", "item_id", "check_out", "qty",
            "fob_post_adj", "price", "delivery_mode", "batch_id"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    return df.withColumn("exported_at", F.lit(None).cast("timestamp"))


def test_ingest_order_lines_prices_and_filter(spark):
    rows = [
        ("S1", "L1", "A", "H", "Contract", "I", "1/5/2024 7:03", "12.0000", "n/a", "10.5", "Dlv", "b"),
        ("S2", "L1", "A", "H", "Contract", "I", "1/5/2024 7:03", "-3", "", None, "Dlv", "b"),
        ("S3", "L1", "A", "H", "Contract", "I", "1/5/2024 7:03", "7.5", "11", "10", "Dlv", "b"),
        (None, "L1", "A", "H", "Contract", "I", "1/5/2024 7:03", "1", "1", "1", "Dlv", "b"),
        ("S4", None, "A", "H", "Contract", "I", "1/5/2024 7:03", "1", "1", "1", "Dlv", "b"),
    ]
    got = {r.sales_id: r for r in exports.ingest_order_lines(_order_lines(spark, rows)).collect()}
    assert sorted(got) == ["S1", "S2", "S3"]
    assert got["S1"].qty == Decimal("12") and got["S1"].fob_post_adj == Decimal("10.5")
    assert got["S2"].qty == Decimal("-3") and got["S2"].fob_post_adj is None
    assert got["S3"].fob_post_adj == Decimal("11")


def test_ingest_order_lines_rejects_non_numeric_quantity(spark):
    rows = [("S1", "L1", "A", "H", "Contract", "I", "1/5/2024 7:03", "twelve", "1", "1", "Dlv", "b")]
    with pytest.raises(Exception):
        exports.ingest_order_lines(_order_lines(spark, rows)).collect()


def test_legacy_serials_round_half_to_even(spark):
    cols = ["sales_id", "load_id", "ship_to", "customer_name", "hq_name", "program_status", "item_id",
            "check_out", "qty", "fob_post_adj", "price", "commodity_name", "product_name"]
    rows = [("S", "L", "A", "N", "H", "Commit", "I", serial, "1", None, "2", "C", "P")
            for serial in ["45034.5", "45035.5", "45092.22292", "#VALUE!", None]]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).withColumn("fact_key", F.lit(1).cast("long"))
    got = [(r.ship_date, r.check_out_text) for r in exports.ingest_legacy_order_lines(df).collect()]
    epoch = dt.date(1899, 12, 30)
    assert got[0][0] == epoch + dt.timedelta(days=45034)
    assert got[1][0] == epoch + dt.timedelta(days=45036)
    assert got[2] == (dt.date(2023, 6, 15), "6/15/2023 0:00")
    assert got[3] == (None, None) and got[4] == (None, None)


def _loads(spark, rows):
    df = spark.createDataFrame(rows, "load_id string, shipping_charged decimal(18,4), shipping_cost decimal(18,4), "
                                     "pallets decimal(10,2)")
    return df.select("load_id", F.lit("Carrier").alias("carrier_name"), F.lit("W").alias("warehouse"),
                     F.lit("2024-01-05").alias("ship_date"), "shipping_charged", "shipping_cost", "pallets",
                     F.lit("b").alias("batch_id"), F.lit(None).cast("timestamp").alias("exported_at"))


def test_freight_status_band_and_suspect(spark):
    raw = _loads(spark, [
        ("L1", Decimal("100"), Decimal("80"), Decimal("22")),
        ("L2", Decimal("0"), Decimal("50"), Decimal("21.99")),
        ("L3", Decimal("10"), Decimal("5"), Decimal("18")),
        ("L4", None, Decimal("5"), Decimal("17.99")),
        ("L5", Decimal("0"), Decimal("5"), None),
        ("L6", Decimal("0"), Decimal("5"), Decimal("30")),
    ])
    modes = spark.createDataFrame([("L1", "DLV"), ("L2", "PUP"), ("L3", "PUP"), ("L4", "DLV"), ("L5", "DLV")],
                                  "load_id string, mode string")
    got = {r.load_id: r for r in staging.stage_load_freight(raw, modes, CFG).collect()}
    assert got["L1"].status == "Freight Charged (DLV)" and got["L1"].band == "Full" and got["L1"].margin == Decimal("20")
    assert got["L2"].status == "Valid Zero (FOB)" and got["L2"].band == "Partial" and got["L2"].margin is None
    assert got["L3"].status == "FOB with Freight (Review)" and got["L3"].band == "Partial" and got["L3"].suspect == 0
    assert got["L4"].status == "Missing (Null)" and got["L4"].band == "Underutilized" and got["L4"].suspect == 1
    assert got["L5"].status == "Missing Freight (DLV)" and got["L5"].band == "UNKNOWN" and got["L5"].is_clean == 0
    # No line names L6: unknown mode, so a zero charge is suspect.
    assert got["L6"].status == "Review" and got["L6"].suspect == 1 and got["L6"].is_clean == 0
    assert got["L1"].is_clean == 1 and got["L2"].is_clean == 1


def test_contract_tiers_lowest_tier_then_price(spark):
    lines = spark.createDataFrame([
        ("S1", "L", "I1", "C1", "H1", "Apples"),
        ("S2", "L", "I2", "C2", "H1", "Apples"),
        ("S3", "L", "I3", "C3", "H1", "Pears"),
        ("S4", "L", "I4", "C4", "H2", "Plums"),
        ("S5", "L", None, None, None, None),
    ], "sales_id string, load_id string, item_id string, ship_to string, hq_id string, commodity_id string")
    rules = spark.createDataFrame([
        ("C1", "H1", "I1", None, Decimal("9")),
        ("C1", "H1", "I1", None, Decimal("8")),
        (None, "H1", "I1", None, Decimal("7")),
        (None, "H1", "I2", None, Decimal("6")),
        (None, "H1", None, "Apples", Decimal("5")),
        (None, "H1", None, "Pears", Decimal("4")),
        (None, "H1", None, "Pears", Decimal("3")),
    ], "customer_id string, hq_id string, item_id string, commodity_id string, contract_fob decimal(18,6)")
    got = {r.sales_id: r for r in pricing.match_contracts(lines, rules).collect()}
    assert (got["S1"].match_tier, got["S1"].contract_fob) == (1, Decimal("8"))
    assert (got["S2"].match_tier, got["S2"].contract_fob) == (2, Decimal("6"))
    assert (got["S3"].match_tier, got["S3"].contract_fob, got["S3"].match_label) == (3, Decimal("3"), "Tier3_HQCommodity")
    assert (got["S4"].match_tier, got["S4"].contract_fob, got["S4"].no_match) == (4, None, 1)
    assert got["S5"].match_label == "NoMatch"


def test_dated_match_ends_inclusive_and_best_rule(spark):
    lines = spark.createDataFrame([
        ("S1", "L", "I1", "C1", "H1", "Apples", dt.date(2024, 1, 31)),
        ("S2", "L", "I1", "C1", "H1", "Apples", dt.date(2024, 2, 1)),
        ("S3", "L", "I9", "C9", "H1", "Apples", dt.date(2024, 6, 1)),
        ("S4", "L", "I9", "C9", "H9", "Kiwi", None),
    ], "sales_id string, load_id string, item_id string, ship_to string, hq_id string, commodity_id string, ship_date date")
    rules = spark.createDataFrame([
        (1, "C1", "H1", "I1", "Apples", Decimal("9"), dt.date(2024, 1, 1), dt.date(2024, 1, 31), "Contract", "Active"),
        (2, None, "H1", "I1", "Apples", Decimal("5"), dt.date(2024, 1, 1), None, "Contract", "Active"),
        (3, None, "H1", None, "Apples", Decimal("4"), dt.date(2024, 1, 1), None, "Contract", "Future"),
        (4, None, "H1", None, "Apples", Decimal("4"), dt.date(2024, 1, 1), None, "Contract", "Active"),
        (5, None, "H1", None, "Apples", Decimal("1"), dt.date(2024, 1, 1), None, "Open Market", "Active"),
        (6, None, "H1", None, "Apples", Decimal("1"), dt.date(2024, 5, 1), dt.date(2024, 4, 1), "Contract", "Active"),
        (7, None, "H1", None, "Apples", Decimal("1"), dt.date(2024, 1, 1), None, "Contract", "Expired"),
    ], "rule_key long, customer_id string, customer_hq_id string, item_id string, commodity_id string, "
       "contract_fob decimal(18,6), effective_date date, expiration_date date, contract_type string, "
       "contract_status string")
    got = {r.sales_id: r for r in pricing.match_dated_contracts(lines, rules).collect()}
    assert (got["S1"].match_tier, got["S1"].rule_key) == (1, 1)
    assert (got["S2"].match_tier, got["S2"].rule_key) == (2, 2)
    assert (got["S3"].match_tier, got["S3"].rule_key, got["S3"].contract_fob) == (3, 3, Decimal("4"))
    assert (got["S4"].match_tier, got["S4"].rule_key) == (4, None)


def test_rule_overlaps_match_brute_force(spark):
    import itertools
    specs = [
        (1, "H", "A", dt.date(2024, 1, 1), dt.date(2024, 3, 31)),
        (2, "H", "A", dt.date(2024, 3, 31), None),
        (3, "H", "A", dt.date(2024, 4, 1), dt.date(2024, 4, 1)),
        (4, "H", "A", dt.date(2025, 1, 1), None),
        (5, "H", "B", dt.date(2024, 1, 1), None),
        (6, None, "A", dt.date(2024, 1, 1), None),
        (7, None, "A", dt.date(2023, 12, 31), dt.date(2024, 1, 1)),
        (8, "H", "A", dt.date(2024, 2, 1), dt.date(2024, 1, 1)),
    ]
    rows = [(k, None, h, None, c, Decimal(k), s, e, "Contract", "Active") for k, h, c, s, e in specs]
    rules = spark.createDataFrame(rows, "rule_key long, customer_id string, customer_hq_id string, item_id string, "
                                  "commodity_id string, contract_fob decimal(18,6), effective_date date, "
                                  "expiration_date date, contract_type string, contract_status string")
    got = {(r.rule_key_a, r.rule_key_b): (r.overlap_start, r.overlap_end) for r in pricing.dated_rule_overlaps(rules).collect()}
    far = dt.date(9999, 12, 31)
    usable = [s for s in specs if s[4] is None or s[4] >= s[3]]
    want = {}
    for a, b in itertools.combinations(sorted(usable), 2):
        if (a[1], a[2]) != (b[1], b[2]):
            continue
        start, end = max(a[3], b[3]), min(a[4] or far, b[4] or far)
        if start <= end:
            want[(a[0], b[0])] = (start, None if end == far else end)
    assert got == want


def test_price_variance_exact(spark):
    df = spark.createDataFrame([
        ("a", Decimal("100"), Decimal("1200"), Decimal("10")),
        ("b", Decimal("100"), Decimal("1000"), Decimal("10")),
        ("c", Decimal("3"), Decimal("0.3"), Decimal("0.1")),
        ("d", Decimal("5"), Decimal("50"), None),
    ], "id string, cases decimal(18,4), revenue decimal(37,10), contract_fob decimal(18,6)")
    got = {r.id: r for r in price_variance(df).collect()}
    assert got["a"].total_variance == Decimal("200") and got["a"].variance_per_case == 2.0 and got["a"].actual_fob == 12.0
    assert got["b"].total_variance == 0 and got["b"].negative_variance == 0
    # 0.1 x 3 is exactly 0.3 in decimal, so no spurious negative.
    assert got["c"].total_variance == 0 and got["c"].negative_variance == 0
    assert got["d"].total_variance is None and got["d"].negative_variance == 0


def test_allocation_by_case_share(spark):
    fact = spark.createDataFrame([
        ("L1", 1, dt.date(2024, 3, 5), Decimal("30")),
        ("L1", 2, dt.date(2024, 3, 5), Decimal("10")),
        ("L1", -1, dt.date(2024, 3, 5), Decimal("10")),
        ("L2", 1, dt.date(2024, 3, 9), Decimal("5")),
    ], "load_id string, customer_key long, ship_date date, cases decimal(18,4)")
    loads = spark.createDataFrame([("L1", Decimal("400"), Decimal("1000")), ("L2", None, Decimal("0"))],
                                  "load_id string, margin decimal(19,4), charged decimal(18,4)")
    got = {r.customer_key: r for r in calc.freight_allocation(fact, loads, CFG).collect()}
    assert got[1].allocated_margin == pytest.approx(240.0) and got[2].allocated_margin == pytest.approx(80.0)
    assert got[1].allocated_charged == pytest.approx(600.0 + 0.0)
    assert set(got) == {1, 2}


def test_impact_band_boundaries(spark):
    df = spark.createDataFrame([(Decimal(v),) for v in ["-100", "-100.01", "-1000", "-10000", "-10000.01"]],
                               "v decimal(38,10)")
    got = [r.b for r in df.select(exc.impact_band(F.col("v"), CFG.variance_bands).alias("b")).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "Critical"]
    df = spark.createDataFrame([(Decimal(v),) for v in ["-500", "-2000", "-2000.01"]], "v decimal(19,4)")
    got = [r.b for r in df.select(exc.impact_band(F.col("v"), CFG.freight_bands).alias("b")).collect()]
    assert got == ["Medium", "High", "Critical"]


def test_options_correct_source_quirks(spark):
    df = spark.createDataFrame([("(120.00)",), ("-5",), ("$7.50",)], "contract_fob string")
    df = df.select(F.lit("H").alias("customer_hq"), F.lit("C").alias("commodity"), "contract_fob",
                   F.lit("Contract").alias("program_status"), F.lit("b").alias("batch_id"))
    kept = [r.contract_fob for r in exports.ingest_contract_rules(df, keep_sign=True).collect()]
    assert kept == [Decimal("-120"), Decimal("-5"), Decimal("7.5")]
    cust = spark.createDataFrame([("C1", "H", "N", "H", "3", "Open Market", "R", "S", "P", "Y")],
                                 "customer_id string, customer_hq_id string, customer_name string, "
                                 "customer_hq_name string, status_key string, status string, region string, "
                                 "segment string, sales_rep_id string, active_flag string")
    assert staging.stage_customers(cust, CFG).first().f_status == 1
    fixed = WarehouseConfig(status_without_spaces=True)
    row = staging.stage_customers(cust, fixed).first()
    assert (row.status, row.f_status) == ("OPENMARKET", 0)
