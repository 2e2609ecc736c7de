"""Mixing, sharding, packing and token files against plain Python versions."""

import os
import tempfile
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crateledger.llm import mixing, packing, sharding, token_files
from crateledger.llm.jobs import byte_tokenizer

SCHEMA = "doc_id long, text string, source string, size string"


def made_up_documents():
    """Documents made up for the tests, with nulls, empty texts, copies and a clashing column."""
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(["wörd"] * int(rng.integers(1, 60))) + f" {i % 9}.", f"s{i % 5 if i % 3 else 0}", "x")
            for i in range(400)]
    rows += [(1000, None, None, None), (1001, "", "s1", None), (1002, " \n\t ", None, ""), (1003, "a  b \n c d<|endoftext|>", None, "y"),
             (1004, "lang " * 20_000, "s2", "y"), *[(2000 + i, "the same text again", "s0", "z") for i in range(150)]]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        left = total - sum(fixed.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in sizes if x not in fixed) for s in sizes if s not in fixed}
        over = {s: most * sizes[s] for s, t in shares.items() if t > most * sizes[s]}
        if not over:
            return shares | fixed
        fixed |= over


def test_words_are_runs_without_ascii_white_space(spark):
    texts = ["two words", None, "", " \t\r\n\x0b\x0c ", " lead", "trail ", "\u00a0 \u2003", "a\x1fb\x00c", "日本 語", "x" * 70_000 + " y", "z"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    got = {r.id: r.words for r in rows.select("id", mixing.count_words("text").alias("words")).collect()}
    assert got == {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in enumerate(texts)}


def test_mix_meets_targets(docs):
    rows = mixing.planned_copies(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.mix_copies <= 3
        sizes[r.source] += r.mix_size
        taken[r.source] += r.mix_size * r.mix_copies
        largest[r.source] = max(largest[r.source], r.mix_size)
    for source, target in expected_targets(dict(sizes)).items():
        assert abs(taken[source] - target) <= 1.1 * largest[source] + 1
        assert {round(r.mix_target, 6) for r in rows if r.source == source} == {round(target, 6)}
    again = {r.doc_id: r.mix_copies for r in mixing.planned_copies(docs.repartition(3)).collect()}
    assert again == {r.doc_id: r.mix_copies for r in rows}
    assert mixing.mix_sources(docs).count() == sum(r.mix_copies for r in rows)
    assert mixing.mix_sources(docs).columns == docs.columns
    assert sorted((r.doc_id, r["size"], r.taken) for r in mixing.taken_words(docs).collect()) == sorted(
        (r.doc_id, r.mix_size, r.mix_size * r.mix_copies) for r in rows)


def test_mix_keeps_columns_named_like_its_own(spark):
    rows = [(i, f"word {i}", "s", f"b{i}", i, "x") for i in range(20)] + [(5, "word 5", "s", "b5", 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_batch string, mix_size int, `a.b` string")
    assert sorted(map(tuple, mixing.mix_sources(docs).collect())) == sorted(rows)
    assert [r.taken for r in mixing.taken_words(docs).collect()] == [2] * 21


def test_mix_of_more_rows_than_a_product_of_longs_holds(spark):
    """Copies add up to the rate at places far along a source's line."""
    rate, offset, place = 3 << 28, 12345, 40_000_000_007
    got = spark.range(place, place + 2).select(mixing.whole_numbers_below(F.col("id"), F.lit(rate), F.lit(offset))).collect()
    assert [r[0] for r in got] == [(p * rate + offset) >> 28 for p in (place, place + 1)]


def test_shards_are_even_and_numbered(spark, docs):
    path = tempfile.mkdtemp() + "/shards"
    sharding.write_shards(docs, path, 7)
    rows = sharding.read_shards(spark, path).collect()
    texts = {r[0]: (r[1] or "").encode() for r in made_up_documents()}
    assert {r.doc_id for r in rows} == set(texts)
    shards = defaultdict(list)
    for r in rows:
        assert r["size"] == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id])
        shards[r.shard].append(r)
    total, longest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in shards.values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
        assert abs(sum(r["size"] for r in shard) - total / 7) <= longest
    # The copies fit into a shard, so they stay together.
    assert len({r.shard for r in rows if 2000 <= r.doc_id}) == 1


def test_written_shards_hold_all_documents(spark, docs):
    path = tempfile.mkdtemp() + "/shards"
    named = docs.withColumnsRenamed({"source": "_text", "size": "_id"})
    sharding.write_shards(named, path, 3)
    assert sorted(map(str, spark.read.parquet(path).select(*named.columns).collect())) == sorted(map(str, named.collect()))


def reference_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(byte_tokenizer())
    return {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in made_up_documents()}


def test_words_encode_as_the_whole_text_does():
    from tokenizers import Tokenizer

    from crateledger.llm.tokens import WordEncoder

    tokenizer, encoder = Tokenizer.from_file(byte_tokenizer()), WordEncoder(byte_tokenizer())
    # Made-up texts with every kind of gap between words.
    parts = ["a", "Bc", "é", "漢", "1", "²", " ", " ", "\n", "\n", ".", "!", "'s", "<|endoftext|>", "\t", "\u0085", "-", "हि", "😀"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_rare_words_do_not_fill_the_memory():
    from crateledger.llm.tokens import WordEncoder

    encoder = WordEncoder(byte_tokenizer())
    for start in range(0, 400_000, 50_000):
        encoder.encode(["the " + " ".join(map(str, range(start, start + 50_000)))])
    assert len(encoder._words) < 320_000


def test_pieces_make_up_whole_documents(docs):
    ids, got, sequences = reference_ids(), defaultdict(dict), defaultdict(dict)
    for r in packing.pack(docs, byte_tokenizer(), 64).collect():
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert r.length == len(piece) and r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(ids[r.doc_id])
        got[r.doc_id][r.start] = piece
        sequences[r.sequence_id][r.offset] = r.length
    assert {d: [x for _, p in sorted(pieces.items()) for x in p] for d, pieces in got.items()} == ids
    for number, pieces in sequences.items():
        end = 0
        for offset, length in sorted(pieces.items()):
            assert offset == end
            end += length
        assert end == 64 or number == max(sequences) and end < 64


def test_token_files_round_trip(spark, docs):
    folder, at = tempfile.mkdtemp() + "/tokens", 0
    token_files.write_token_files(docs, folder, byte_tokenizer())
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    for doc_id, ids in sorted(reference_ids().items()):
        r = rows.pop(doc_id)
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert not rows and any(name.endswith(".ids") for name in os.listdir(folder))


def test_empty_tables(spark, empty):
    folder = tempfile.mkdtemp() + "/tokens"
    token_files.write_token_files(empty, folder, byte_tokenizer())
    sharding.write_shards(empty, folder + "-shards")
    for result in (mixing.mix_sources(empty), mixing.taken_words(empty), sharding.read_shards(spark, folder + "-shards"), packing.pack(empty, byte_tokenizer()),
                   token_files.read_token_files(spark, folder)):
        assert result.count() == 0
