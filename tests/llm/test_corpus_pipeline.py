"""The stages from documents to packed sequences, one after another, on made-up documents."""

import tempfile
import zlib

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, lang string, toxicity string, quality int, mix_size int"


@pytest.fixture(scope="module")
def folder(spark):
    """Sentences, insults ('blorghead') and junk made up for the test, with columns named like the stages' own."""
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for i in range(600):
        words = [f"{'bcdfg'[x % 5]}a{'lmnrst'[x % 6]}o{x}" for x in rng.integers(0, 400, 60)]
        toxic, good = int(i % 6 == 0), int(i % 7 != 0)
        if toxic:
            words[10] = words[40] = "blorghead"
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!#" for w in words), f"s{i % 3}", "en", "mine", 7, i))
        labels.append((i, good, toxic))
    # Copies of two clean documents: one exact, one with a word changed, and a repeated row.
    rows += [(700, rows[1][1], "s0", "en", "mine", 7, 0), (701, rows[2][1] + " more", "s0", "en", "mine", 7, 0), rows[3]]
    path = tempfile.mkdtemp()
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["toxicity"](spark, docs, folder)
    assert kept.columns == docs.columns and {(r.toxicity, r.quality) for r in kept.collect()} == {("mine", 7)}
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if "blorghead" not in r.text.lower()}
    kept = stages["quality"](spark, kept, folder)
    assert {r.doc_id for r in kept.collect()} == {
        i for i, r in rows.items() if "blorghead" not in r.text.lower() and "#" not in r.text}
    one_each = stages["near duplicates"](spark, kept, folder)
    assert sorted(r.doc_id for r in one_each.collect()) == sorted({r.doc_id for r in kept.collect()} - {700, 701})
    mixed = stages["mixing"](spark, one_each, folder).collect()
    assert all(r == rows[r.doc_id] for r in mixed) and {r.source for r in mixed} == {"s0", "s1", "s2"}


def test_whole_run_gives_full_sequences(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    filled = {}
    for r in pieces:
        assert r.length * 4 == len(r.ids) and r.ids_crc32 == zlib.crc32(r.ids)
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert all(n == 1024 for s, n in filled.items() if s != max(filled))


def test_no_documents_give_no_pieces(spark, folder):
    empty = tempfile.mkdtemp()
    spark.createDataFrame([], COLUMNS).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(f"{empty}/labels.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
