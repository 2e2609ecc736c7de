"""Page text, vector search, fingerprints, near duplicates and classifiers."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crateledger.llm import fingerprints, html_text, near_duplicates, quality, topk, toxicity

# A page made up for the test, with everything that stands around an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
<nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies, as all do, and so on, and on.</p></div>
<main><article><h1>A &amp; B</h1><p><b>First,<br>of   all<p>Then &lt;this&gt;, that, and <a href="#">a link</a>.</p><p>Short.</p>
<form><p>Your mail</p></form><script>var t="</p>"</script><ul><li>One<li>Two</ul></article></main>
<aside><p>Read more, much more, of the same, here.</p></aside>
<section id="comments"><p>What a long comment, with many commas, and words, and more.</p></section><footer>&copy; us</footer>"""


def test_main_text():
    assert html_text.main_text(PAGE) == "A & B\n\nFirst, of all\n\nThen <this>, that, and a link.\n\nShort.\n\nOne\n\nTwo"
    assert [html_text.main_text(x) for x in (None, "", "<nav><a>x</a></nav>", "plain  words")] == ["", "", "", "plain words"]
    assert html_text.main_text("<div>" * 3000 + "<p>deep, deep text</p>") == "deep, deep text"


def test_sections_named_after_their_headings_stay():
    """Ids made from headings, and text beside the longest section; menus, adverts and comments go."""
    long = "A long paragraph, with commas, and words, that goes on for a while, as they do. " * 4
    page = f"""<body><div><div class="left-sidebar"><p>Other things, to read, or not.</p></div>
        Text before with <b>bold</b> words, and <a href="/x">a link</a> in it.
        <div><h2 id="search-results">Search results</h2><p>{long}</p><p>{long}</p>
          <section id="related-work"><h3 id="comments">Comments</h3><p>Short words on work.</p></section>
          <div class="ad-slot"><p>Buy this, and that, now.</p></div></div>
        Text after.<ul class="share-links"><li>Share it, please, with all.</li></ul>
        <div id="commentList"><p>I read it, twice, and liked it, mostly.</p></div></div></body>"""
    long = long.strip()
    assert html_text.main_text(page).split("\n\n") == [
        "Text before with bold words, and a link in it.", "Search results", long, long, "Comments", "Short words on work.",
        "Text after."]


@pytest.mark.parametrize("wrapper", ['class="page has-sidebar"', 'id="search-results-article"', 'class="share"><div id="menuPage"'])
def test_article_in_a_wrapper_named_like_a_menu(wrapper):
    """Pages made up for the test."""
    article = "".join(f"<p>Part {i} of the text, which is long, and has commas.</p>" for i in range(9))
    around = '<div class="sidebar"><p>Other things, to read, or not.</p></div>'
    text = "\n\n".join(f"Part {i} of the text, which is long, and has commas." for i in range(9))
    for title in ("", "<h1>Title</h1>"):
        page = f"<body><div {wrapper}>{around}<div>{title}{article}</div></div></body>"
        assert html_text.main_text(page) == ("Title\n\n" if title else "") + text
    comments = "<p>A long comment, with commas, and more.</p>" * 20
    assert html_text.main_text(f'<div>{article}</div><div id="comments">{comments}</div>') == text


def test_short_sections_beside_a_long_one_are_kept():
    """A page made up for the test."""
    long = "".join(f"<p>Part {i} of the text, which is long, and has commas.</p>" for i in range(9))
    page = (f"<body><div><p>Short opening.</p></div><div>{long}</div><div><p>Short closing paragraph.</p></div>"
            '<div><a href="/1">One</a> <a href="/2">Two</a></div></body>')
    blocks = html_text.main_text(page).split("\n\n")
    assert len(blocks) == 11 and blocks[0] == "Short opening." and blocks[-1] == "Short closing paragraph."


def test_extract_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, None), (2, None, None, None)],
                                  "page_id long, url string, html string, text string")
    rows = html_text.extract_text(pages).collect()
    assert sorted(r.page_id for r in rows) == [1, 2, 2] and all(r.n_chars == len(r.text) for r in rows)


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8).round(2).tolist() for i in range(300)} | {i: [0.5] * 8 for i in range(300, 340)}
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [])]
    table = spark.createDataFrame([*vectors.items(), (5, vectors[5]), *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in topk.nearest(table, F.col("vec_id") % 20 == 0, k=4, block=50).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items()}
    for q in range(0, 340, 20):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        assert got.pop(q) == [(i, -s) for s, i in scores]
    assert not got


def test_queries_copied_for_every_block_stay_off_the_driver(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    found = topk.nearest(vectors, F.col("vec_id") % 2 == 0, block=4)
    assert found.count() == 100
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_fingerprints_follow_edits(spark):
    rng = np.random.default_rng(2)
    texts = {i: " ".join(map(str, rng.integers(0, 10**6, 200))) for i in range(40)} | {50: None, 51: "é", 52: "ab " * 900}
    rows = {r.doc_id: r for r in fingerprints.edit_robustness(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)).collect()}
    order = sorted(texts, reverse=True)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, after, third = texts[doc_id] or "", texts[following] or "", len(texts[doc_id] or "") // 3
        changed = text[: len(text) - third] + after[:third]
        r = rows[doc_id]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert r.fingerprint == fingerprints.fingerprint(text) and r.near_next == fingerprints.likeness(
            r.fingerprint, fingerprints.fingerprint(after))
        if doc_id < 40:
            assert r.near_edited > 0.4 > r.near_next
    assert fingerprints.likeness("3:a:b", "3:a:b") == 1.0


def common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_alignment_equals_full_table():
    rng = np.random.default_rng(3)
    for _ in range(150):
        a = rng.integers(0, 50, rng.integers(1, 400))
        b = np.delete(a, rng.integers(0, len(a), len(a) // 15))
        b = np.insert(b, rng.integers(0, len(b) + 1, len(a) // 20), 99)
        want = common_subsequence(a.tolist(), b.tolist()) / max(len(a), len(b))
        got = near_duplicates.aligned_share(a.astype("u8"), b.astype("u8"))
        assert got == pytest.approx(want) if want >= 0.8 else got < 0.8


def test_groups_of_near_duplicates(spark):
    rng = np.random.default_rng(5)
    base = [[f"w{x}" for x in rng.integers(0, 5000, 150)] for _ in range(12)]
    rows, want = [], {}
    for g, words in enumerate(base):
        for copy in range(8 if g < 6 else 1):
            text = list(words)
            if copy > 1:
                text[int(rng.integers(0, 150))] = "changed"
            rows.append((g * 100 + copy, " ".join(text).upper() if copy == 1 else " ".join(text)))
            want[g * 100 + copy] = g * 100
    rows += [(9000, None), (9001, ""), (9002, "!!"), (9003, "two words"), (9004, "Two words.")]
    want |= {9000: 9000, 9001: 9000, 9002: 9002, 9003: 9003, 9004: 9003}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.group for r in near_duplicates.near_duplicate_groups(docs).collect()} == want
    assert {r.doc_id for r in near_duplicates.without_near_duplicates(docs).collect()} == set(want.values())
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_texts_unlike_the_first_of_their_sketches_find_their_group(spark):
    """An original, longer copies with smaller ids, and a cut copy that is only near the original."""
    rng = np.random.default_rng(8)
    rows = []
    for g in range(3):
        words = [f"w{x}" for x in rng.integers(0, 5000, 200)]
        rows += [(g * 100 + i, " ".join(words + [f"v{x}" for x in rng.integers(0, 5000, 40)])) for i in range(30)]
        rows += [(g * 100 + 50, " ".join(words)), (g * 100 + 51, " ".join(words[:160]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.group for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: i // 100 * 100 for i, _ in rows}


def test_a_shared_passage_costs_few_comparisons_and_hides_no_group(spark, monkeypatch):
    """Texts of one passage and the same other words in different orders, and two near copies among them."""
    rng = np.random.default_rng(4)
    passage, rest = [f"p{x}" for x in range(110)], np.array([f"r{x}" for x in range(90)])
    rows = [(i, " ".join([*passage, *rng.permutation(rest)])) for i in range(400)]
    rows.append((900, rows[300][1].replace("r7 ", "new ")))
    compared, pairs = near_duplicates.compared, []

    def counted(*args):
        found = compared(*args)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "compared", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.group for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: i for i in range(400)} | {900: 300}
    assert sum(pairs) < 25 * len(rows)


def test_sketches_find_texts_with_many_changes():
    rng = np.random.default_rng(6)
    found = 0
    for _ in range(300):
        words = rng.integers(0, 1 << 60, 300).astype("u8")
        changed = np.where(rng.random(300) < 0.15, rng.integers(0, 1 << 60, 300).astype("u8"), words)
        one, other = (near_duplicates.sketches(*near_duplicates.run_hashes(x, np.zeros(300, dtype=int)))[1] for x in (words, changed))
        found += (one == other).any()
    assert found >= 270


def test_repeated_rows_stay_once_and_rows_without_id_all(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f!"), (None, "x"), (None, "x")],
                                 "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in near_duplicates.without_near_duplicates(docs).collect()) == ["1", "None", "None"]


def test_word_counts_never_rule_out_texts_that_align():
    rng = np.random.default_rng(9)
    for size in (5, 40, 400, 20_000):
        a = rng.integers(0, 50, size).astype("u8")
        b = np.delete(a, rng.choice(size, size // 5, replace=False))
        sides = [(np.array([len(x)]), near_duplicates.word_counts(x, np.zeros(len(x), dtype=int), 1)) for x in (a, b)]
        assert near_duplicates.may_align(*sides[0], *sides[1], 0.8).all()


def test_long_chains_become_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(100, 101)], "a long, b long")
    got = {r.doc_id: r.group for r in near_duplicates.connected(links).collect()}
    assert got == {i: 0 for i in range(31)} | {100: 100, 101: 100}


def test_only_threats_to_the_person_addressed_count():
    """Sentences made up for the test."""
    grammar = toxicity.ClauseGrammar({})
    clean = ["She hurt her knee.", "They tried to kill him.", "I don't want to hurt you.", "I know he would kill you.",
             "You told her to kill the lights."]
    for text in [*clean, " ".join(clean * 200)]:
        assert grammar.score(text) == toxicity.BIAS
    for text in ("I will kill you.", "I’ll hurt you!", "Je vais te tuer.", "Ich werde dich töten.", "Te voy a matar."):
        assert grammar.score("It was late. " + text) > 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts made up for the test: some with made-up insults, some of them junk."""
    rng = np.random.default_rng(6)
    rows, labels = [], []
    for i in range(600):
        words = [f"{'bcdfg'[x % 5]}a{'lmnrst'[x % 6]}o{x}" for x in rng.integers(0, 400, 60)]
        toxic, good = int(i % 6 == 0), int(i % 7 != 0)
        if toxic:
            words[10] = words[40] = "blorghead"
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!#" for w in words)))
        labels.append((i, good, toxic))
    odd = [(1000, None), (1001, "")]
    return (spark.createDataFrame(rows + odd, "doc_id long, text string"),
            spark.createDataFrame([*labels, (1000, None, None)], "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("judge, label", [(toxicity.predictions, "toxic"), (quality.predictions, "quality")])
def test_held_out_accuracy(labelled, judge, label):
    docs, labels = labelled
    rows = judge(docs, labels).join(labels, "doc_id", "left").collect()
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r[label] is not None]
    assert len(tested) > 80 and sum(r.predicted == r[label] for r in tested) / len(tested) > 0.97
    assert judge(docs, labels.limit(0)).count() == 602
