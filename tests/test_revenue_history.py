"""Revenue by reason and by export month, price suspects, the forecast's
backtest and exception tracking, against brute-force versions."""

import os
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from crateledger.operators.staging import with_date_and_revenue
from crateledger.plans import jobs

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_dir(), request.param)


def precedence(r):
    """The copy that counts is the greatest."""
    return (r.exported_at, r.revenue is not None, r.revenue or 0, r.ship_date is not None,
            -r.ship_date.toordinal() if r.ship_date else 0)


def month_number(d):
    return d.year * 12 + d.month - 1


def test_restatement_replays_the_exports(spark, folder):
    w = jobs.open_warehouse(spark, folder)
    rows = [r for r in with_date_and_revenue(w.raw_sales).collect() if r.item_id is not None and r.exported_at]
    last = month_number(w.table("order_lines").agg(F.max("exported_at")).first()[0])
    want = {}
    for export in range(min(month_number(r.exported_at) for r in rows), last + 1):
        standing = {}
        for r in rows:
            key = (r.sales_id, r.load_id, r.item_id)
            if month_number(r.exported_at) <= export and (key not in standing or precedence(r) > precedence(standing[key])):
                standing[key] = r
        sums = defaultdict(lambda: [0, Decimal(0)])
        for r in standing.values():
            if r.ship_date and r.revenue is not None:
                sums[month_number(r.ship_date)][0] += 1
                sums[month_number(r.ship_date)][1] += r.revenue
        for ship in {*sums, *(s for s, e in want if e == export - 1)}:
            lines, revenue = sums[ship]
            before = want.get((ship, export - 1))
            want[ship, export] = (lines, revenue, revenue - before[1] if before else None)
    got = {(month_number(r.ship_month), month_number(r.export_month)): (r.lines, r.revenue, r.change)
           for r in jobs.revenue_restatement_monthly(spark, folder).collect()}
    assert got == want


def test_every_exported_line_has_one_reason(spark, folder):
    w = jobs.open_warehouse(spark, folder)
    groups, want = defaultdict(list), Counter()
    for r in with_date_and_revenue(w.raw_sales).collect():
        groups[r.sales_id, r.load_id, r.item_id].append(r)
    clean = {(r.sales_id, r.load_id, r.item_id) for r in w.staged_sales.where("is_clean = 1").collect()}
    promoted = {(r.sales_id, r.load_id, r.item_id) for r in w.promoted_sales.collect()}
    revenue = defaultdict(list)
    for key, copies in groups.items():
        copies.sort(key=precedence, reverse=True)
        for i, r in enumerate(copies):
            reason = ("SUPERSEDED" if i else "REPEATED" if len(copies) > 1 else "INCOMPLETE" if key not in clean
                      else "REPORTED" if key in promoted else "NON_PRODUCE")
            place = (*((r.ship_date.year, r.ship_date.month) if r.ship_date else (None, None)), reason)
            want[place] += 1
            revenue[place] += [r.revenue] if r.revenue is not None else []
    got = jobs.unreported_revenue_monthly(spark, folder).collect()
    assert sum(r.lines for r in got) == w.table("order_lines").count()
    with_ids = {(r.year, r.month, r.reason): (r.lines, r.revenue) for r in got if r.reason != "NO_ID"}
    assert with_ids == {k: (n, sum(revenue[k]) if revenue[k] else None) for k, n in want.items()}


def test_price_suspects(spark, folder):
    lines, prices = jobs.open_warehouse(spark, folder).sales_wide.collect(), defaultdict(list)
    for r in lines:
        prices[r.item_id].append(r.fob_price)
    usual = {item: median(p) for item, p in prices.items()}
    want = {(r.sales_id, r.load_id, r.item_id) for r in lines if usual[r.item_id] > 0 and not (
        usual[r.item_id] / 2 <= r.fob_price <= usual[r.item_id] * 2)}
    got = jobs.unit_price_suspects(spark, folder).collect()
    assert {(r.sales_id, r.load_id, r.item_id) for r in got} == want and len(got) == len(want)


def test_exceptions_since_an_earlier_export(spark, folder):
    after_all = jobs.exception_resolution_tracking(spark, folder, "2200-01-01T00:00:00Z").collect()
    log = Counter(r.exception_id for r in jobs.exception_log(spark, folder).collect())
    assert {r.exception_id: r.rows_now for r in after_all} == log
    assert all(r.status == "OPEN" and not r.is_new and r.rows_before == r.rows_now for r in after_all)
