"""Source divergence, against plain sums over all terms."""

import random
import re
from collections import Counter

import numpy as np

from crateledger.llm.source_divergence import skyband, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_plain_sums(docs):
    docs = [tuple(x or "" for x in d) for d in docs]
    rows = []
    for lang in {d[1] for d in docs}:
        counts, holders, whole = {}, Counter(), Counter()
        for text, _, source in (d for d in docs if d[1] == lang):
            terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
            counts.setdefault(source, Counter()).update(terms)
            whole.update(terms)
            holders.update(set(terms))
        kept = [t for t, n in holders.items() if n >= 10]

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        all_p, q = {s: shares(c) for s, c in counts.items()}, shares(whole)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s, p in all_p.items():
            pairs = [(-sum(f(p[t], o[t]) for t in kept), other) for other, o in all_p.items() if other != s]
            terms = [(-f(p[t], q[t]), t) for t in kept if counts[s][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                rows += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(rows)


def test_divergence_equals_plain_sums(spark):
    """Texts of made-up terms; many have equal counts."""
    rng = random.Random(8)
    terms = [a + b for a in ("ba", "É", "zo", "ß", "Qu") for b in ("", "n", "ra", "TI", "ü", "x")]
    docs = []
    for i in range(240):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None])
        mine = terms[: 12 + 6 * len(source or "") * (lang == "en")]
        docs.append((" ".join(rng.choices(mine, k=rng.choice([0, 3, 12]))) + ".1", lang, source))
    docs += [("alone here", "fr", "s1"), (None, "fr", "s2"), ("", "en", ""), ("ba_ba " * 5000, "en", "s9")] + docs[:20]
    table = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, rank int").repartition(5)
    assert sorted(map(tuple, source_divergence(table).collect())) == by_plain_sums(docs)
    assert source_divergence(table.limit(0)).count() == 0


def test_skyband_keeps_terms_with_few_before_them():
    rng = np.random.default_rng(2)
    count, lang_count, term = rng.integers(0, 30, 6000), rng.integers(0, 30, 6000), rng.permutation(6000).astype(str).astype(object)
    some = rng.choice(6000, 500, replace=False)
    kept = set(skyband(count, lang_count, term, 3).tolist())
    for i in [*some.tolist(), *kept]:
        before = (count >= count[i]) & (lang_count <= lang_count[i]) & (term < term[i])
        assert (before.sum() < 3) == (i in kept)
