"""Queries without reference SQL, against brute-force pandas versions over the
same stored layer tables (small and odd inputs)."""

import math
import os

import pandas as pd
import pytest

from crateledger.plans import jobs

from .conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def pdf(df):
    return df.toPandas()


def in_cal(d):
    return d.notna() & (d >= pd.Timestamp("2020-01-01").date()) & (d <= pd.Timestamp("2030-12-31").date())


@pytest.fixture(scope="module", params=FOLDERS)
def wh(request, spark):
    folder = os.path.join(data_dir(), request.param)
    w = jobs.open_warehouse(spark, folder)
    return folder, w


def test_freight_allocation(spark, wh):
    folder, w = wh
    fact, loads = pdf(w.sales_wide), pdf(w.fact_loads)
    got = pdf(jobs.freight_allocation(spark, folder))
    fact["cases_f"] = fact["cases"].astype(float)
    totals = fact.groupby("load_id")["cases_f"].sum()
    f = fact[(fact.customer_key != -1) & in_cal(fact.ship_date)].copy()
    f["year"] = [d.year for d in f.ship_date]
    f["month"] = [d.month for d in f.ship_date]
    f = f.merge(loads[["load_id", "margin", "charged"]], on="load_id")
    f["share"] = f.cases_f / f.load_id.map(totals)
    f["m"] = f.margin.astype(float) * f.share
    f["c"] = f.charged.astype(float) * f.share
    want = f.groupby(["customer_key", "year", "month"]).agg(m=("m", lambda s: s.sum(min_count=1)),
                                                            c=("c", lambda s: s.sum(min_count=1))).reset_index()
    assert len(got) == len(want)
    merged = want.merge(got, on=["customer_key", "year", "month"])
    assert len(merged) == len(want)
    for a, b in zip(merged.m, merged.allocated_margin):
        assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    for a, b in zip(merged.c, merged.allocated_charged):
        assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_top_loss_lines(spark, wh):
    folder, w = wh
    fact = pdf(w.sales_wide)
    got = pdf(jobs.top_loss_lines_monthly(spark, folder))
    f = fact[(fact.total_variance.notna()) & in_cal(fact.ship_date)].copy()
    f = f[f.total_variance < 0]
    f["year"] = [d.year for d in f.ship_date]
    f["month"] = [d.month for d in f.ship_date]
    f = f.sort_values(["year", "month", "total_variance", "sales_id", "load_id", "item_id"])
    f["loss_rank"] = f.groupby(["year", "month"]).cumcount() + 1
    want = f[f.loss_rank <= 10]
    key = ["year", "month", "loss_rank", "sales_id", "load_id", "item_id"]
    assert sorted(map(tuple, want[key].values.tolist())) == sorted(map(tuple, got[key].values.tolist()))


def test_leakage_and_match_rate(spark, wh):
    folder, w = wh
    fact, cust = pdf(w.sales_wide), pdf(w.dim_customer)
    f = fact[(fact.customer_key != -1) & in_cal(fact.ship_date)].merge(
        cust[["customer_key", "status_code"]], on="customer_key")
    f["year"] = [d.year for d in f.ship_date]
    f["month"] = [d.month for d in f.ship_date]
    got = pdf(jobs.contract_match_rate(spark, folder))
    c = f[f.status_code == "CONTRACT"]
    want = c.groupby(["year", "month"]).agg(eligible=("sales_id", "size"),
                                            matched=("match_tier", lambda s: int((s < 4).sum()))).reset_index()
    m = want.merge(got, on=["year", "month"])
    assert len(m) == len(want) == len(got)
    assert (m.eligible_x == m.eligible_y).all() and (m.matched_x == m.matched_y).all()
    leak = pdf(jobs.hq_contract_leakage_monthly(spark, folder))
    f["hq"] = f.hq_id.fillna("<null>")
    f["neg"] = [float(v) if v is not None and v < 0 else 0.0 for v in f.total_variance]
    want = f.groupby(["hq", "year", "month"]).agg(lines=("sales_id", "size"), loss=("neg", "sum")).reset_index()
    leak["hq"] = leak.hq_id.fillna("<null>")
    m = want.merge(leak, on=["hq", "year", "month"])
    assert len(m) == len(want) == len(leak)
    assert (m.lines_x == m.lines_y).all()
    assert all(math.isclose(a, float(b), abs_tol=1e-6) for a, b in zip(m.loss_x, m.loss_y))


def test_period_flags(spark, wh):
    folder, w = wh
    fact = pdf(w.fact_sales)
    got = pdf(jobs.period_flags(spark, folder))
    cal = fact[in_cal(fact.ship_date)]
    rd = max(cal.ship_date)
    assert set(got.report_date) == {rd}
    g = got.merge(fact[["sales_id", "load_id", "item_id", "ship_date"]], on=["sales_id", "load_id", "item_id"])
    for d, ytd, w4, w8 in zip(g.ship_date, g.is_ytd, g.is_4w, g.is_8w):
        assert ytd == int(d is not None and d.year == rd.year and d <= rd)
        assert w4 == int(d is not None and 0 <= (rd - d).days <= 28)
        assert w8 == int(d is not None and 0 <= (rd - d).days <= 56)


def test_distinct_estimates_and_quantiles(spark, wh):
    folder, w = wh
    staged = pdf(w.staged_sales)
    got = pdf(jobs.approx_active_customers_monthly(spark, folder))
    s = staged[(staged.is_clean == 1) & staged.ship_date.notna()].copy()
    s["year"] = [d.year for d in s.ship_date]
    s["month"] = [d.month for d in s.ship_date]
    want = s.groupby(["year", "month"]).agg(lines=("sales_id", "size"), c=("ship_to", "nunique"),
                                            i=("item_id", "nunique")).reset_index()
    m = want.merge(got, on=["year", "month"])
    assert len(m) == len(want) == len(got)
    assert (m.lines_x == m.lines_y).all()
    assert all(abs(a - b) <= 0.05 * a for a, b in zip(m.c, m.customers))
    assert all(abs(a - b) <= 0.05 * a for a, b in zip(m.i, m["items"]))
    fact, com = pdf(w.sales_wide), pdf(w.dim_commodity)
    q = pdf(jobs.price_per_case_quantiles(spark, folder))
    f = fact[fact.actual_fob.notna() & in_cal(fact.ship_date)].merge(
        com[["commodity_key", "commodity_id"]].rename(columns={"commodity_id": "cid"}), on="commodity_key", how="left")
    f["year"] = [d.year for d in f.ship_date]
    f["month"] = [d.month for d in f.ship_date]
    groups = {k: sorted(v.actual_fob) for k, v in f.groupby(["cid", "year", "month"])}
    assert len(groups) == len(q)
    for row in q.itertuples():
        vals = groups[(row.commodity_id, row.year, row.month)]
        n = len(vals)
        assert row.lines == n
        for quant, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in vals
            below = sum(x < v for x in vals)
            at_or_below = sum(x <= v for x in vals)
            assert below <= quant * n + 0.01 * n and at_or_below >= quant * n - 0.01 * n


def test_dated_match_brute_force(spark, wh):
    folder, w = wh
    lines = pdf(w.sales_wide)
    rules = pdf(w.table("dated_rules"))
    got = pdf(jobs.dated_contract_match(spark, folder)).set_index(["sales_id", "load_id", "item_id"])
    usable = rules[rules.contract_fob.notna() & rules.effective_date.notna()
                   & (rules.expiration_date.isna() | (rules.expiration_date >= rules.effective_date))
                   & (rules.contract_type != "Open Market") & rules.contract_status.isin(["Active", "Future"])]
    ur = list(usable.itertuples())
    for line in lines.itertuples():
        best = None
        for r in ur:
            if not (r.effective_date <= line.ship_date and (pd.isna(r.expiration_date) or line.ship_date <= r.expiration_date)):
                continue
            if r.customer_id is not None and r.customer_id == line.ship_to and r.item_id == line.item_id:
                tier = 1
            elif r.customer_id is None and r.customer_hq_id == line.hq_id and r.item_id is not None and r.item_id == line.item_id:
                tier = 2
            elif r.item_id is None and r.customer_hq_id == line.hq_id and r.commodity_id == line.commodity_id:
                tier = 3
            else:
                continue
            cand = (tier, r.contract_fob, r.rule_key)
            best = cand if best is None or cand < best else best
        row = got.loc[(line.sales_id, line.load_id, line.item_id)]
        if best is None:
            assert row.match_tier == 4 and pd.isna(row.rule_key)
        else:
            assert (row.match_tier, row.rule_key) == (best[0], best[2])


def test_carrier_cost_per_pallet(spark, wh):
    folder, w = wh
    loads, fact = pdf(w.fact_loads), pdf(w.sales_wide)
    got = pdf(jobs.carrier_cost_per_pallet_monthly(spark, folder))
    cases = fact.groupby("load_id")["cases"].apply(lambda s: float(sum(s))).to_dict()
    l = loads[(loads.carrier_key != -1) & in_cal(loads.load_date)].copy()
    l["year"] = [d.year for d in l.load_date]
    l["month"] = [d.month for d in l.load_date]
    l["cases_f"] = l.load_id.map(cases)
    l["cost_f"] = l.cost.astype(float)
    l["pallets_f"] = l.pallets.astype(float)
    want = l.groupby(["carrier_key", "year", "month"]).agg(
        loads=("load_id", "size"), cost=("cost_f", "sum"), pallets=("pallets_f", "sum"),
        cases=("cases_f", lambda s: s.sum(min_count=1))).reset_index()
    m = want.merge(got, on=["carrier_key", "year", "month"])
    assert len(m) == len(want) == len(got)
    assert (m.loads_x == m.loads_y).all()
    for c, p_, k, cpp, cpc in zip(m.cost_x, m.pallets_x, m.cases_x, m.cost_per_pallet, m.cost_per_case):
        assert (p_ > 0 and math.isclose(c / p_, cpp, rel_tol=1e-9)) or (p_ == 0 and pd.isna(cpp))
        assert (pd.notna(k) and k > 0 and math.isclose(c / k, cpc, rel_tol=1e-9)) or pd.isna(cpc)


def test_performance_rating(spark, wh):
    folder, w = wh
    fact = pdf(w.fact_sales)
    got = pdf(jobs.performance_rating(spark, folder)).set_index("customer_key")
    f = fact[fact.customer_key != -1]
    for key, g in f.groupby("customer_key"):
        priced = g[g.contract_fob.notna()]
        on = int((priced.total_variance >= 0).sum())
        row = got.loc[key]
        assert row.lines == len(g) and row.priced_lines == len(priced) and row.on_target_lines == on
        if len(priced) == 0:
            assert row.rating == "No Contract"
        else:
            share = on / len(priced)
            want = "Excellent" if share >= 0.9 else "Good" if share >= 0.7 else "Fair" if share >= 0.5 else "Below Target"
            assert row.rating == want


def test_volume_forecast_method(spark, wh):
    folder, w = wh
    staged, imap = pdf(w.staged_sales), pdf(w.table("item_map"))
    got = pdf(jobs.volume_forecast(spark, folder))
    mp = {}
    for r in imap.itertuples():
        if r.item_id is not None and r.commodity_id not in (None, "UNKNOWN"):
            k = r.item_id.strip().upper()
            mp[k] = min(mp.get(k, r.commodity_id), r.commodity_id)
    s = staged[(staged.is_clean == 1) & in_cal(staged.ship_date)].copy()
    s["com"] = [("UNKNOWN" if (i is None or mp.get(i.strip().upper()) in (None, "UNKNOWN")) else mp[i.strip().upper()])
                for i in s.item_id]
    s["m"] = [d.year * 12 + d.month - 1 for d in s.ship_date]
    s["cases_f"] = s.cases.astype(float)
    hist = s.groupby(["com", "m"])["cases_f"].sum()
    for row in got.itertuples():
        h = hist.loc[row.commodity_id]
        last = s.m.max()
        age = {last - m: v for m, v in h.items()}
        months = max(age) + 1
        level = sum(age.get(a, 0) for a in range(3)) / min(3, months)
        assert math.isclose(row.level_cases, level, rel_tol=1e-9)
        target = last + row.horizon
        assert (row.year, row.month) == (target // 12, target % 12 + 1)
        ago = sum(age.get(a, 0) for a in range(12, 15)) / 3
        if months >= 15 and ago > 0:
            assert math.isclose(row.forecast_cases, level * age.get(12 - row.horizon, 0) / ago, rel_tol=1e-9)
        else:
            assert math.isclose(row.forecast_cases, level, rel_tol=1e-9)
