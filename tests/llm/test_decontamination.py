"""Benchmark passages in documents, against a search through all windows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from crateledger.llm import words as word_hashes
from crateledger.llm.decontamination import benchmark_hits
from crateledger.llm.words import hashed_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_all_windows(docs, items):
    rows = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            n = min(10, len(v))
            windows = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add("" if item_id is None else str(item_id))
        ids = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        rows.append((doc_id, len(w), len(hit), len(found), ids, bool(hit)))
    return sorted(rows)


def test_words_hash_alike_in_slices_of_any_size(monkeypatch):
    texts = pa.array(["Été à dix", "", "dix", "a-b" * 50, "", "été"])[1:]
    whole = [(words, owner) for _, _, words, owner in hashed_words(texts)]
    monkeypatch.setattr(word_hashes, "SLICE", 5)
    slices = [(words, owner + first) for first, _, words, owner in hashed_words(texts)]
    assert len(whole) == 1 and len(slices) > 2
    for i in (0, 1):
        assert np.concatenate([s[i] for s in slices]).tolist() == whole[0][i].tolist()


def test_hits_equal_a_search_through_all_windows(spark):
    """Texts of a few made-up words, so that passages overlap and recur."""
    rng = random.Random(3)
    some = lambda n, kinds: " ".join(rng.choice(["un", "Deux", "Été", "4", "cinq-six", "x"][:kinds]) for _ in range(n))
    items = [(i, some(rng.choice([3, 9, 10, 11, 30]), 6)) for i in range(30)]
    items += [(5, some(12, 6)), (31, items[0][1]), (32, ""), (33, None), (None, some(14, 6)), (34, "seul")]
    docs = [(i, some(rng.choice([0, 2, 9, 10, 60]), 6)) for i in range(60)]
    docs += [(100 + i, f"{some(20, 2)}. {t} !{some(3, 6)}") for i, (_, t) in enumerate(items)]
    docs += [(7, "Seul"), (7, "Seul"), (8, None), (9, "ÉTÉ été " * 300), (10, items[3][1] * 2)]
    table = spark.createDataFrame([(*d, "z") for d in docs], "doc_id long, text string, n_words string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, benchmark_hits(table, bench).collect())) == by_all_windows(docs, items)
    for d, b in ((table.limit(0), bench), (table, bench.limit(0))):
        assert all(not r.contaminated and not r.n_hit for r in benchmark_hits(d, b).collect())


def test_passage_after_a_long_text_without_any_is_found(spark):
    """Texts of more than a slice's bytes are hashed apart from those after them; all words are made up."""
    item = "ein zwei drei vier sieben acht neun zehn elf zwölf"
    docs = [(1, "so " * (word_hashes.SLICE // 2)), (2, f"Und {item} und")]
    found = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1),
                           spark.createDataFrame([(7, item)], "item_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r.n_items) for r in found] == [(word_hashes.SLICE // 2, 0, 0), (12, 10, 1)]
