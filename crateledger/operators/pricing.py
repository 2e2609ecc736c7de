"""Contract price matching: the tier hierarchy and its dated variant.

A sales line is priced by the most specific rule that covers it: tier 1 is
(customer, item), tier 2 (HQ, item), tier 3 (HQ, commodity); the lowest tier
with a candidate wins, then the lowest price. Undated rules are reduced to one
price per tier key before joining, so each tier is a single left join that
cannot multiply lines; small rule tables are broadcast by adaptive execution
from their measured size. Dated rules are reduced the same way to one row per
tier key and month, which holds the best rule of each span of days, so a line
meets one row per tier however many rules overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateledger.functions.text import flag

TIER_LABELS = {1: "Tier1_CustomerItem", 2: "Tier2_HQItem", 3: "Tier3_HQCommodity", 4: "NoMatch"}
# Dated rules must be of one of these statuses to apply.
USABLE_RULE_STATUSES = ["Active", "Future"]

# Line columns each tier compares against rule columns, in order.
TIER_KEYS = {
    1: (["ship_to", "item_id"], ["customer_id", "item_id"]),
    2: (["hq_id", "item_id"], ["hq_id", "item_id"]),
    3: (["hq_id", "commodity_id"], ["hq_id", "commodity_id"]),
}


def tier_label(tier: Column) -> Column:
    out = F.lit(None).cast("string")
    expr = None
    for t, label in TIER_LABELS.items():
        expr = F.when(tier == t, label) if expr is None else expr.when(tier == t, label)
    return expr.otherwise(out)


def _tier_prices(rules: DataFrame, tier: int) -> DataFrame:
    """Lowest price per key of one tier, from rules of that tier's shape."""
    _, rule_cols = TIER_KEYS[tier]
    if tier == 1:
        shaped = rules.where(F.col("customer_id").isNotNull() & F.col("item_id").isNotNull())
    elif tier == 2:
        shaped = rules.where(F.col("customer_id").isNull() & F.col("hq_id").isNotNull() & F.col("item_id").isNotNull())
    else:
        shaped = rules.where(F.col("item_id").isNull() & F.col("hq_id").isNotNull() & F.col("commodity_id").isNotNull())
    return shaped.groupBy(*[F.col(c).alias(f"_t{tier}_{c}") for c in rule_cols]).agg(
        F.min("contract_fob").alias(f"_t{tier}_fob")
    )


def match_contracts(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``match_tier``, ``match_label``, ``contract_fob`` and ``no_match``.

    ``lines`` carries ship_to, item_id, hq_id and commodity_id; ``rules``
    carries customer_id, hq_id, item_id, commodity_id and contract_fob, with
    NULLs where a rule does not constrain. Comparisons are exact.
    """
    out = lines
    for tier in (1, 2, 3):
        line_cols, rule_cols = TIER_KEYS[tier]
        prices = _tier_prices(rules, tier)
        cond = None
        for lc, rc in zip(line_cols, rule_cols):
            term = out[lc] == prices[f"_t{tier}_{rc}"]
            cond = term if cond is None else cond & term
        out = out.join(prices, cond, "left").drop(*[f"_t{tier}_{rc}" for rc in rule_cols])
    tier = (
        F.when(F.col("_t1_fob").isNotNull(), 1)
        .when(F.col("_t2_fob").isNotNull(), 2)
        .when(F.col("_t3_fob").isNotNull(), 3)
        .otherwise(4)
        .cast("int")
    )
    return (
        out.withColumn("match_tier", tier)
        .withColumn("match_label", tier_label(F.col("match_tier")))
        .withColumn("contract_fob", F.coalesce("_t1_fob", "_t2_fob", "_t3_fob").cast("decimal(18,6)"))
        .withColumn("no_match", flag(F.col("match_tier") == 4))
        .drop("_t1_fob", "_t2_fob", "_t3_fob")
    )


def staged_rules_for_matching(staged_rules: DataFrame) -> DataFrame:
    """Clean staged rules in the generic rule shape (no customer or item)."""
    return staged_rules.where(F.col("is_clean") == 1).select(
        F.lit(None).cast("string").alias("customer_id"),
        "hq_id",
        F.lit(None).cast("string").alias("item_id"),
        "commodity_id",
        "contract_fob",
    )


def usable_dated_rules(rules: DataFrame) -> DataFrame:
    """Dated rules that can apply: priced, started, not inverted, not Open
    Market, and Active or Future."""
    return rules.where(
        F.col("contract_fob").isNotNull()
        & F.col("effective_date").isNotNull()
        & (F.col("expiration_date").isNull() | (F.col("expiration_date") >= F.col("effective_date")))
        & (F.col("contract_type") != "Open Market")
        & F.col("contract_status").isin(USABLE_RULE_STATUSES)
    )


def _monthly_terms(rules: DataFrame, keys: dict[str, str], last_day: Column, name: str) -> DataFrame:
    """The rules of one tier by key and month.

    ``keys`` maps line columns to rule columns. Column ``name`` lists the spans
    of days within the month that rules cover, each with its best price and
    rule. A month has under 500 different spans, so the list stays short. Rules
    are followed up to ``last_day``, the last one asked for.
    """
    ends = F.least("expiration_date", last_day)  # least skips NULL, an open end
    months = F.when(F.col("effective_date") <= ends, F.sequence(
        F.trunc("effective_date", "month"), F.trunc(ends, "month"), F.expr("interval 1 month")))
    by_month = [*[F.col(rule).alias(f"_{line}") for line, rule in keys.items()], F.col("_month")]
    spans = rules.withColumn("_month", F.explode(months)).groupBy(
        *by_month, F.greatest("effective_date", "_month").alias("first"),
        F.least("expiration_date", F.last_day("_month")).alias("last"),
    ).agg(F.min(F.struct("contract_fob", "rule_key")).alias("best"))
    return spans.groupBy(*[f"_{line}" for line in keys], "_month").agg(
        F.collect_list(F.struct("first", "last", "best")).alias(name))


def match_dated_contracts(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best dated rule of each line: lowest tier, then price, then rule key.

    ``lines`` needs ship_to, item_id, hq_id, commodity_id and ship_date; all its
    columns stay. Adds ``match_tier`` (4 without a rule), ``rule_key`` and
    ``contract_fob``. Both ends of a rule's validity are inclusive and a NULL
    end is open. Lines without a ship date match no rule.
    """
    usable = usable_dated_rules(rules)
    last_day = lines.agg(F.max("ship_date")).scalar()
    customer, item = F.col("customer_id"), F.col("item_id")
    tiers = [
        (usable.where(customer.isNotNull() & item.isNotNull()), {"ship_to": "customer_id", "item_id": "item_id"}),
        (usable.where(customer.isNull() & item.isNotNull()), {"hq_id": "customer_hq_id", "item_id": "item_id"}),
        (usable.where(item.isNull()), {"hq_id": "customer_hq_id", "commodity_id": "commodity_id"}),
    ]
    out, found = lines, []
    for tier, (shaped, keys) in enumerate(tiers, 1):
        terms = _monthly_terms(shaped, keys, last_day, f"_tier{tier}")
        on = F.trunc("ship_date", "month") == F.col("_month")
        for line in keys:
            on &= F.col(line) == F.col(f"_{line}")
        out = out.join(terms, on, "left").drop("_month", *[f"_{line}" for line in keys])
        valid = F.filter(f"_tier{tier}", lambda span: F.col("ship_date").between(span["first"], span["last"]))
        best = F.array_min(F.transform(valid, lambda span: span["best"]))
        found.append(F.when(best.isNotNull(), F.struct(F.lit(tier).alias("tier"), best.alias("rule"))))
    return out.withColumn("_best", F.coalesce(*found)).withColumns({
        "match_tier": F.coalesce("_best.tier", F.lit(4)).cast("int"),
        "rule_key": F.col("_best.rule.rule_key"),
        "contract_fob": F.col("_best.rule.contract_fob").cast("decimal(18,6)"),
    }).drop("_best", "_tier1", "_tier2", "_tier3")


def dated_rule_overlaps(rules: DataFrame) -> DataFrame:
    """Pairs of usable dated rules of one scope whose validity periods share
    a day, with the shared span and both prices.

    Scope is (customer, HQ, item, commodity) with NULLs equal. Two periods
    overlap exactly when the later-starting rule starts inside the other one,
    so candidates are found per month: every rule is listed under each month
    it covers, and meets only the rules that start in one of those months.
    Work grows with the months covered and the pairs found, not with the
    square of a scope's size. Open ends are listed up to the last start month
    of any rule, after which no rule can start.
    """
    u = usable_dated_rules(rules)
    scope_cols = ["customer_id", "customer_hq_id", "item_id", "commodity_id"]
    last_start = u.agg(F.max("effective_date")).first()[0]
    if last_start is None:
        return u.select(
            F.col("rule_key").alias("rule_key_a"), F.col("rule_key").alias("rule_key_b"),
            F.col("effective_date").alias("overlap_start"), F.col("expiration_date").alias("overlap_end"),
            F.col("contract_fob").alias("price_a"), F.col("contract_fob").alias("price_b"),
        ).limit(0)
    scope = F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("\u0000")) for c in scope_cols]).alias("_scope")
    first_month = F.trunc("effective_date", "month")
    last_month = F.trunc(F.least(F.coalesce("expiration_date", F.lit(last_start)), F.lit(last_start)), "month")
    covering = u.select(
        scope, "rule_key", "contract_fob", "effective_date", "expiration_date",
        F.explode(F.sequence(first_month, last_month, F.expr("interval 1 month"))).alias("_month"),
    )
    starting = u.select(scope, "rule_key", "contract_fob", "effective_date", "expiration_date",
                        first_month.alias("_month"))
    a, b = covering.alias("a"), starting.alias("b")
    later = (F.col("a.effective_date") < F.col("b.effective_date")) | (
        (F.col("a.effective_date") == F.col("b.effective_date")) & (F.col("a.rule_key") < F.col("b.rule_key"))
    )
    inside = F.col("a.expiration_date").isNull() | (F.col("b.effective_date") <= F.col("a.expiration_date"))
    pairs = a.join(b, (F.col("a._scope") == F.col("b._scope")) & (F.col("a._month") == F.col("b._month")) & later & inside)
    lo = F.col("a.rule_key") < F.col("b.rule_key")
    end = F.least("a.expiration_date", "b.expiration_date")  # least skips NULL, an open end
    return pairs.select(
        F.when(lo, F.col("a.rule_key")).otherwise(F.col("b.rule_key")).alias("rule_key_a"),
        F.when(lo, F.col("b.rule_key")).otherwise(F.col("a.rule_key")).alias("rule_key_b"),
        F.col("b.effective_date").alias("overlap_start"),
        end.alias("overlap_end"),
        F.when(lo, F.col("a.contract_fob")).otherwise(F.col("b.contract_fob")).alias("price_a"),
        F.when(lo, F.col("b.contract_fob")).otherwise(F.col("a.contract_fob")).alias("price_b"),
    )
