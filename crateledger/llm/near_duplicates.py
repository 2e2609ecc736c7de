"""Groups of near-duplicate documents by order min-hash and banded alignment.

A text's runs of five words, numbered when they recur, are hashed. Each of
several sketches takes the runs with the smallest hashes and keeps them in the
order of the text, so texts agree in a sketch when they share runs in the same
order. Texts that agree are not compared with each other, which would take the
square of their number, but with leads, by aligning their words:

1. each text with the smallest doc_id that any of its sketches leads to;
2. texts that are still in different groups, with the smallest doc_id of every
   sketch. A text that failed in step 1 has sketches of what it doesn't share
   with that lead too, so a passage common to many texts can't hide a group;
3. what is left, with the smallest doc_id among texts of each similar length,
   so longer or shorter versions can't hide a group either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateledger.llm.storage import stored
from crateledger.llm.words import GOLDEN, hashed_words, mixed, runs

RUN_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 32
CHUNK = 64
# Words are counted in this many cells to tell early which texts can't align.
CELLS = 256
# Lengths are of one class up to about this ratio; texts that align are at most 5 classes apart.
LENGTH_RATIO, CLASSES_APART = 1.05, 5
# The low bits of a hash that hold a run's place instead.
PLACE = np.uint64((1 << 28) - 1)
LAST = np.uint64((1 << 64) - 1)


def run_hashes(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``RUN_WORDS`` words within one text, and the text of each."""
    if len(words) < RUN_WORDS:
        return words[:0], owner[:0]
    inside = owner[: len(owner) - RUN_WORDS + 1] == owner[RUN_WORDS - 1 :]
    return runs(words, slice(None), RUN_WORDS)[inside], owner[: len(inside)][inside]


def sketches(hashed: np.ndarray, owner: np.ndarray, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have runs, and the order min-hashes of each, from the runs' hashes and texts.

    A sketch holds the two runs with the smallest hashes, or the only one.
    """
    if not len(hashed):
        return np.empty(0, dtype=np.int64), np.empty((0, SKETCHES), dtype=np.int64)
    # Number the occurrences of each run in the order of the text.
    in_text = mixed(hashed + owner.astype(np.uint64) * GOLDEN)
    order = np.argsort(in_text)
    same = in_text[order[1:]] == in_text[order[:-1]]
    again = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    if len(again):
        again = again[np.lexsort((again, in_text[again]))]
        first = np.flatnonzero(np.concatenate([[True], in_text[again[1:]] != in_text[again[:-1]]]))
        occurrence = np.arange(len(again)) - np.repeat(first, np.diff(np.append(first, len(again))))
        hashed = hashed.copy()
        hashed[again] += occurrence.astype(np.uint64) * GOLDEN
    texts, begins = np.unique(owner, return_index=True)
    place = np.arange(len(hashed), dtype=np.uint64) & PLACE
    keys = np.empty((len(texts), SKETCHES), dtype=np.int64)
    for i in range(SKETCHES):
        number = np.uint64((SKETCHES * salt + i + 1) * 0x632BE59BD9B4E019 % 2**64)
        rolled = mixed(hashed + number) & ~PLACE | place
        one = np.minimum.reduceat(rolled, begins) & PLACE
        rolled[one] = LAST
        two = np.minimum.reduceat(rolled, begins)
        two = np.where(two == LAST, one, two & PLACE)
        keys[:, i] = mixed((hashed[np.minimum(one, two)] + number) * GOLDEN + hashed[np.maximum(one, two)]).view(np.int64)
    return texts, keys


def word_counts(words: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """How many words of each text fall into each cell, 255 at most."""
    cells = owner * CELLS + (words % np.uint64(CELLS)).astype(np.int64)
    return np.minimum(np.bincount(cells, minlength=texts * CELLS), 255).astype(np.uint8).reshape(texts, CELLS)


def by_text(words: np.ndarray, owner: np.ndarray, texts: int) -> list[np.ndarray]:
    return np.split(words, np.searchsorted(owner, np.arange(1, texts)))


def aligned_share(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Words that align in order, over the longer text's length.

    Only places up to ``1 - least`` of that length apart are aligned: texts as
    similar as ``least`` never need more. Rows of the alignment are kept as
    bits of one integer, of the band alone.
    """
    if len(a) > len(b):
        a, b = b, a
    longer = len(b)
    if not longer:
        return 1.0
    if len(a) < least * longer:
        return 0.0
    same = a == b[: len(a)]
    start = len(a) if same.all() else int(np.argmin(same))
    a, b = a[start:], b[start:]
    back = a[::-1] == b[::-1][: len(a)]
    end = len(a) if back.all() else int(np.argmin(back))
    a, b, common = a[: len(a) - end], b[: len(b) - end], start + end
    if not len(a):
        return common / longer
    band = int((1 - least) * longer) + 1
    where: dict[int, int] = {}
    for i, word in enumerate(b.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    low, width = 0, 2 * band + CHUNK
    row = every = (1 << width) - 1
    for i, word in enumerate(a.tolist()):
        if i - band - low >= CHUNK:
            # Places that have left the band are final.
            common += CHUNK - (row & (1 << CHUNK) - 1).bit_count()
            row = row >> CHUNK | ((1 << CHUNK) - 1) << width - CHUNK
            low += CHUNK
        near = where.get(word, 0) >> low
        match = row & near & (1 << i + band + 1 - low) - 1
        if match:
            row = (row + match | row - match) & every
    return (common + width - row.bit_count()) / longer


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values.ravel()))


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` (equal for texts of equal words), ``keys``, ``length`` and ``counts`` of words, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            for first, last, words, owner in hashed_words(texts):
                n = last - first
                held, keys = sketches(*run_hashes(words, owner))
                n_keys = np.zeros(n, dtype=np.int64)
                n_keys[held] = SKETCHES
                digests = [
                    hashlib.blake2b(w.tobytes() or b"-" + texts[first + i].as_py().encode(), digest_size=16).digest()
                    for i, w in enumerate(by_text(words, owner, n))]
                yield pa.RecordBatch.from_arrays(
                    [ids[first:last], pa.array(digests, pa.binary()), _lists(keys, n_keys),
                     pa.array(np.bincount(owner, minlength=n).astype(np.int64)),
                     pa.array([c.tobytes() for c in word_counts(words, owner, n)], pa.binary())],
                    ["doc_id", "digest", "keys", "length", "counts"])

    return stored(_texts(docs).mapInArrow(run, "doc_id long, digest binary, keys array<long>, length long, counts binary"), "sketches")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.coalesce("text", F.lit(""))).alias("text"))


def compared(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` (``a``, ``b``) and whether they are ``linked``, as their texts align well enough; stored.

    Other pairs have ``keys``, sketches of the runs of ``b`` that ``a`` lacks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ones, others = (
                [w for first, last, words, owner in hashed_words(batch.column(c)) for w in by_text(words, owner, last - first)]
                for c in ("text_a", "text_b"))
            linked = np.array([aligned_share(one, other, similarity) >= similarity for one, other in zip(ones, others)], dtype=bool)
            left, places = [], []
            for i in np.flatnonzero(~linked):
                (mine, _), (theirs, _) = (run_hashes(w, np.zeros(len(w), dtype=np.int64)) for w in (others[i], ones[i]))
                left.append(mine[~np.isin(mine, theirs)])
                places.append(np.full(len(left[-1]), i))
            held, keys = sketches(np.concatenate(left), np.concatenate(places), salt=1) if left else sketches(np.empty(0), np.empty(0))
            n_keys = np.zeros(len(linked), dtype=np.int64)
            n_keys[held] = SKETCHES
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(linked), _lists(keys, n_keys)], ["a", "b", "linked", "keys"])

    texts = _texts(docs)
    both = pairs.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b").join(
        texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a long, b long, linked boolean, keys array<long>"), "compared")


def may_align(length_a: np.ndarray, counts_a: np.ndarray, length_b: np.ndarray, counts_b: np.ndarray,
              similarity: float) -> np.ndarray:
    """False where the counts of words rule out that two texts align well enough."""
    apart = np.abs(counts_a.astype(np.int16) - counts_b).sum(axis=1)
    return length_a + length_b - apart >= 2 * similarity * np.maximum(length_a, length_b) - 1e-6


def promising(pairs: DataFrame, groups: DataFrame, sketched: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) in different groups whose counts of words don't rule out that they align."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cells = [np.frombuffer(b"".join(batch[c]), dtype=np.uint8).reshape(-1, CELLS) for c in ("counts_a", "counts_b")]
                good = may_align(batch["length_a"].to_numpy(), cells[0], batch["length_b"].to_numpy(), cells[1], similarity)
                yield batch.loc[good, ["a", "b"]]

    for side in ("a", "b"):
        pairs = pairs.join(groups.withColumnsRenamed({"doc_id": side, "group": f"group_{side}"}), side, "left")
    pairs = pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(sketched.select(
            F.col("doc_id").alias(side), F.col("length").alias(f"length_{side}"), F.col("counts").alias(f"counts_{side}")), side)
    alike = F.least("length_a", "length_b") >= similarity * F.greatest("length_a", "length_b") - 1e-6
    return pairs.where(alike).mapInPandas(run, "a long, b long")


def lead_pairs(keyed: DataFrame) -> DataFrame:
    """``key``, ``first`` and ``a``, the smallest ``first`` of that key, where a key has several; stored."""
    leads = keyed.groupBy("key").agg(F.min("first").alias("a"), F.max("first").alias("last")).where("a < last").drop("last")
    return stored(keyed.join(leads, "key").select("key", "first", "a"), "shared-keys")


def length_pairs(shared: DataFrame, groups: DataFrame, sketched: DataFrame) -> DataFrame:
    """Texts whose key still holds several groups, each with the leads of similar length in other groups (``a`` < ``b``).

    Of each text's keys the one with the most texts is taken, and of a group's
    texts of one length one.
    """
    texts = shared.select("key", "first").join(groups.withColumnRenamed("doc_id", "first"), "first", "left").withColumn(
        "group", F.coalesce("group", "first"))
    mixed_keys = texts.groupBy("key").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high")
    size = F.floor(F.log(F.col("length")) / F.log(F.lit(LENGTH_RATIO)))
    texts = texts.join(mixed_keys.select("key", "n"), "key").join(
        sketched.select(F.col("doc_id").alias("first"), size.alias("size")), "first")
    leads = texts.groupBy("key", "size").agg(F.min(F.struct("first", "group")).alias("lead"))
    looking = texts.groupBy("first", "group", "size").agg(F.max(F.struct("n", "key")).alias("k")).groupBy(
        F.col("k.key").alias("key"), "group", "size").agg(F.min("first").alias("first"))
    near = F.explode(F.sequence(F.col("size") - CLASSES_APART, F.col("size") + CLASSES_APART)).alias("size")
    return looking.select("key", "first", "group", near).join(leads, ["key", "size"]).where(F.col("group") != F.col("lead.group")).select(
        F.least("first", "lead.first").alias("a"), F.greatest("first", "lead.first").alias("b"))


def connected(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``group`` (its smallest id) of every document in a link (``a`` < ``b``).

    Each round hangs all neighbours of a document on the smallest of them,
    first the larger ones, then the smaller ones, until every group is a star.
    """
    edges, before = links, None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("low").alias("a"), "b").distinct()
        lowest = large.groupBy("b").agg(F.min("a").alias("low"))
        small = large.join(lowest, "b").select(
            F.col("low").alias("x"), F.when(F.col("a") == F.col("low"), F.col("b")).otherwise(F.col("a")).alias("y"))
        edges = stored(small.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "groups")
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("b").alias("doc_id"), F.col("a").alias("group")).unionByName(
                edges.select(F.col("a").alias("doc_id"), F.col("a").alias("group")).distinct())
        before = now


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``group``, the smallest doc_id of its group, of every document.

    ``docs`` has ``doc_id`` and ``text``. Two texts are near duplicates when at
    least ``similarity`` of the longer one's words align in order; case, ASCII
    punctuation and white space don't count. Sketches find a pair with the more
    certainty the more alike it is (of texts with 15 % of their words changed
    more than nine in ten). Texts without words, null ones as empty, are only
    grouped when equal; texts of fewer than five words when their words are. A
    document without near duplicates is a group of its own. Repeated rows of a
    doc_id come back as often, rows without one not at all. Other columns are
    ignored.
    """
    sketched = sketch_documents(docs.where("doc_id is not null"))
    # Equal texts need no comparison: one of them stands for all.
    first = sketched.groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys"))
    shared = lead_pairs(stored(first.select("first", F.explode("keys").alias("key")), "sketch-keys"))
    tried = compared(shared.where("first > a").groupBy("first").agg(F.min("a").alias("a")).select(
        "a", F.col("first").alias("b")), docs, similarity)
    groups = connected(tried.where("linked").select("a", "b"))
    shared = shared.unionByName(lead_pairs(tried.select(F.col("b").alias("first"), F.explode("keys").alias("key"))))
    for pairs in (shared.where("first > a").select("a", F.col("first").alias("b")), None):
        pairs = length_pairs(shared, groups, sketched) if pairs is None else pairs
        fresh = pairs.distinct().join(tried.select("a", "b"), ["a", "b"], "left_anti")
        found = compared(promising(fresh, groups, sketched, similarity), docs, similarity)
        tried = tried.unionByName(found)
        links = found.where("linked").select("a", "b")
        if not links.isEmpty():
            known = groups.where(F.col("doc_id") != F.col("group")).select(F.col("group").alias("a"), F.col("doc_id").alias("b"))
            groups = connected(stored(known.unionByName(links), "links"))
    firsts = sketched.groupBy("digest").agg(F.min("doc_id").alias("first")).join(
        groups.withColumnRenamed("doc_id", "first"), "first", "left").select("digest", F.coalesce("group", "first").alias("group"))
    return sketched.select("doc_id", "digest").join(firsts, "digest").select("doc_id", "group")


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group: the one with the smallest doc_id, once. Rows without a doc_id all stay."""
    groups = stored(near_duplicate_groups(docs, similarity), "near-duplicates")
    kept = docs.join(groups.where(F.col("doc_id") != F.col("group")).select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
