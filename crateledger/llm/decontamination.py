"""Finding benchmark passages in training documents by winnowing.

A passage is a run of ten words of a benchmark item, or a whole shorter item.
In each window of that many words the smallest hash of the shorter word runs in
it is kept as a fingerprint, so a passage that a document shares with an item
always leaves the same fingerprint in both. Fingerprints that documents have in
common with the benchmark are extended to their windows, and windows that are
equal as a whole are the hits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crateledger.llm.storage import stored
from crateledger.llm.words import hashed_words, runs

PASSAGE = 10
# The benchmark's fingerprints are also kept as a bit field of this many bits,
# whatever their number. It spares most other fingerprints the exact join.
FIELD_BITS = 24

WINDOWS = pa.struct([("start", pa.int32()), ("span", pa.int32()), ("gram", pa.int64()), ("hash", pa.int64())])
WINDOWS_DDL = "array<struct<start: int, span: int, gram: bigint, hash: bigint>>"
# Text number, start, span, gram and hash of no windows. Hashes keep their type:
# joined with signed numbers they would become floats and lose digits.
NO_WINDOWS = [np.empty(0, dtype=kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64)]


def fingerprints(words: np.ndarray, owner: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``span`` words of one text start, and the smallest hash of the shorter runs in each."""
    count = len(words) - span + 1
    if count < 1:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    gram = (span + 1) // 2
    hashed = runs(words, slice(None), gram)
    least = hashed[:count].copy()
    for i in range(1, span - gram + 1):
        np.minimum(least, hashed[i : i + count], out=least)
    starts = np.flatnonzero(owner[:count] == owner[span - 1 :])
    return starts, least[starts]


def _windows(df: DataFrame, key: str, spans: list[int], keep: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> DataFrame:
    """``key``, ``n_words`` and ``windows`` of every text, those that ``keep`` marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, offsets, parts, total = [], [np.zeros(1, dtype=np.int32)], [], 0
            for first, last, words, owner in hashed_words(batch.column("text")):
                lengths = np.bincount(owner, minlength=last - first)
                begins = np.cumsum(lengths) - lengths
                rows = []
                for span in spans:
                    starts, grams = fingerprints(words, owner, span)
                    kept = keep(grams, lengths[owner[starts]], span)
                    starts, grams = starts[kept], grams[kept]
                    if len(starts):
                        hashed = runs(words, starts, span)
                        rows.append((owner[starts], starts - begins[owner[starts]], np.full(len(starts), span), grams, hashed))
                found = [np.concatenate(c) for c in zip(*rows)] if rows else NO_WINDOWS
                order = np.argsort(found[0], kind="stable")
                parts.append([c[order] for c in found[1:]])
                n_words.append(lengths)
                offsets.append((total + np.cumsum(np.bincount(found[0], minlength=last - first))).astype(np.int32))
                total += len(order)
            columns = [np.concatenate(c) for c in zip(*parts)] if parts else NO_WINDOWS[1:]
            windows = pa.StructArray.from_arrays(
                [pa.array(c.astype(np.int32)) for c in columns[:2]] + [pa.array(c.view(np.int64)) for c in columns[2:]],
                fields=list(WINDOWS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(np.concatenate(n_words or [[]]).astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate(offsets)), windows)], [key, "n_words", "windows"])

    schema = T.StructType([df.schema[key], *T.StructType.fromDDL(f"n_words long, windows {WINDOWS_DDL}")])
    return df.select(key, F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id`` (as text), ``span``, ``gram`` and ``hash`` of every passage, stored; an item without id has an empty one."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    found = _windows(items, "item_id", list(range(1, PASSAGE + 1)),
                     lambda grams, lengths, span: np.minimum(lengths, PASSAGE) == span)
    return stored(found.select("item_id", F.explode("windows").alias("w")).select(
        "item_id", "w.span", "w.gram", "w.hash").distinct(), "benchmark-windows")


def _bit_field(windows: DataFrame) -> np.ndarray:
    """A field of ``2 ** FIELD_BITS`` bits in which those of all fingerprints are set."""
    bit = F.col("gram").bitwiseAND((1 << FIELD_BITS) - 1)
    words = windows.select((bit / 64).cast("int").alias("word"), (bit % 64).cast("int").alias("bit")).groupBy("word").agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    field = np.zeros(1 << FIELD_BITS - 6, dtype=np.int64)
    for word, bits in words.collect():
        field[word] = bits
    return field.view(np.uint64)


def _set_key(*members: str) -> Column:
    """The same text for equal sets of distinct members, whatever their order."""
    return F.concat_ws(":", F.sum(F.xxhash64(*members).cast("decimal(38,0)")), F.bit_xor(F.xxhash64(F.lit(1), *members)))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Words are runs of letters, digits and
    non-ASCII characters, in lower case as far as A to Z. Returns, for every
    row of ``docs``, ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    passage), ``n_items`` (items with a passage there), ``items_sha256`` (of
    their ids, sorted as text and joined by commas) and ``contaminated``. A
    null or empty text has no words and no hits; repeated rows are rated each;
    an item_id on several rows is one item. Either table may be empty.
    """
    passages = benchmark_windows(benchmark)
    spans = sorted(r.span for r in passages.select("span").distinct().collect())
    field = _bit_field(passages)

    def known(grams: np.ndarray, lengths: np.ndarray, span: int) -> np.ndarray:
        bit = grams & np.uint64((1 << FIELD_BITS) - 1)
        return (field[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    rated = stored(_windows(docs, "doc_id", spans, known).withColumn("row", F.monotonically_increasing_id()), "document-windows")
    # Passages of the same items are one set, and so are their items in each document.
    window = ["span", "gram", "hash"]
    sets = passages.groupBy(*window).agg(_set_key("item_id").alias("items"))
    hits = stored(rated.select("row", F.explode("windows").alias("w")).select(
        "row", "w.start", "w.span", "w.gram", "w.hash").join(sets, window).select("row", "start", "span", "items"), "benchmark-hits")
    before = Window.partitionBy("row").orderBy("start", "span").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("span")
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0)))
    words = hits.select("row", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    in_row = hits.select("row", "items").distinct()
    mixes = in_row.groupBy("row").agg(_set_key("items").alias("mix"))
    one_set = sets.groupBy("items").agg(F.min(F.struct(*window)).alias("w")).select("items", "w.*").join(passages, window).select(
        "items", "item_id")
    one_row = mixes.groupBy("mix").agg(F.min("row").alias("row")).join(in_row, "row").select("mix", "items")
    found = one_row.join(one_set, "items").groupBy("mix").agg(F.sort_array(F.collect_set("item_id")).alias("ids")).select(
        "mix", F.size("ids").cast("long").alias("n_items"), F.sha2(F.array_join("ids", ","), 256).alias("items_sha256"))
    return rated.select("row", "doc_id", "n_words").join(words.join(mixes, "row").join(found, "mix"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"))
