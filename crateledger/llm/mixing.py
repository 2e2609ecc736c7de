"""Mix documents of several sources to target weights by systematic sampling.

Each source gets a target number of words. A document's expected copies are
its source's target divided by the words the source has. Laid end to end,
these shares form a line; after one random offset per source, a document is
taken once for every whole number its share crosses. Documents lie on the line
from long to short, so the words taken miss the target by about one long
document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from crateledger.llm.storage import set_aside, stored

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
# Expected copies are whole multiples of 2**-28, so sums over a source are exact.
FRACTION_BITS = 28
# A source's line is cut into cells by length class and by this many buckets;
# a source, or a set of equal texts, of any size spreads over many tasks.
BUCKETS = 64


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Runs of characters other than ASCII white space; 0 for null."""
    if not len(texts):
        return pa.array([], pa.int64())
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets, data = (np.frombuffer(b or b"", dtype=t) for b, t in zip(texts.buffers()[1:], (np.int64, np.uint8)))
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1]
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    begins = ~space
    begins[1:] &= space[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = ~space[firsts]
    return pa.array(np.diff(np.searchsorted(np.flatnonzero(begins), offsets)))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` words to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn and share
    the words of all sources. A target stops at ``most`` times its source's
    size and what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.withColumns({
        "_weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn),
        "_cap": F.col("source_size") * float(most),
    })
    # Sources are filled in the order in which they reach their cap. The level
    # is the words per unit of weight left for a source and those after it.
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    levels = weighted.withColumn("_level", left / F.sum("_weight").over(onwards))
    full = F.col("_cap") <= F.col("_weight") * F.col("_level")
    level = F.max(F.when(~full, F.col("_level"))).over(everywhere)
    return levels.withColumn("target", F.when(full, F.col("_cap")).otherwise(F.col("_weight") * level)).drop(
        "_weight", "_cap", "_level")


def whole_numbers_below(place: Column, rate: Column, offset: Column) -> Column:
    """Whole numbers that the line has crossed at ``place``; rate and offset count in 2**-FRACTION_BITS.

    The place's high and low bits are multiplied apart, so that no product overflows.
    """
    high, low = F.shiftright(place, FRACTION_BITS), place.bitwiseAND(F.lit((1 << FRACTION_BITS) - 1))
    return high * rate + F.shiftright(low * rate + offset, FRACTION_BITS)


def planned_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES,
                   seed: int = 11) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) with the plan of the mix.

    Adds ``mix_size`` (words), ``mix_source_size``, ``mix_target``,
    ``mix_copies`` and ``mix_place``, the row's place on its source's line. A
    null source is a source of its own. Null and empty texts have no words and
    no effect on the totals. An empty table gives an empty plan. Input columns
    with one of the added names are replaced.
    """
    added = ["mix_size", "mix_source_size", "mix_target", "mix_copies", "mix_place"]
    cell = ["_mix_source", "_mix_class", "_mix_bucket"]
    sized = docs.withColumn("mix_size", count_words(F.col("text")))
    placed = sized.withColumns({
        "_mix_source": F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source"))),
        "_mix_class": F.floor(F.log2(F.col("mix_size") + 1) * 8).cast("int"),
        "_mix_bucket": F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int"),
        "_mix_text": F.xxhash64("text"),
    })
    cells = placed.groupBy(*cell).agg(
        F.count(F.lit(1)).alias("_mix_rows"), F.sum("mix_size").alias("_mix_words"), F.min("source").alias("source"))
    sources = source_targets(
        cells.groupBy("_mix_source").agg(F.sum("_mix_words").alias("source_size"), F.min("source").alias("source")),
        weights, most)
    one = 1 << FRACTION_BITS
    rates = sources.select(
        "_mix_source", F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"),
        F.least(F.lit(most * one), F.round(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * one))
        .cast("long").alias("_mix_rate"),
        F.pmod(F.xxhash64("_mix_source", F.lit(seed)), F.lit(one)).alias("_mix_offset"))
    along = Window.partitionBy("_mix_source").orderBy(F.desc("_mix_class"), "_mix_bucket")
    starts = cells.select(
        *cell, (F.sum("_mix_rows").over(along) - F.col("_mix_rows")).alias("_mix_first")).join(rates, "_mix_source")
    # Rows that tie have equal ids and texts, so every run gives them the same places.
    in_cell = Window.partitionBy(*cell).orderBy("doc_id", "_mix_text")
    numbered = placed.join(starts, cell).withColumn("mix_place", F.col("_mix_first") + F.row_number().over(in_cell) - 1)
    line = F.col("_mix_rate"), F.col("_mix_offset")
    copies = (whole_numbers_below(F.col("mix_place") + 1, *line) - whole_numbers_below(F.col("mix_place"), *line)).cast("int")
    return numbered.withColumn("mix_copies", copies).select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], *added)


def repeated(planned: DataFrame) -> DataFrame:
    """Each planned row as often as the mix takes it."""
    return planned.where(F.col("mix_copies") > 0).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix_copies")))).drop("_copy")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 11) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, with all its columns."""
    kept, names = set_aside(docs, {"doc_id", "text", "source"})
    return repeated(planned_copies(kept, weights, most, seed)).select(*names)


def taken_words(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 11) -> DataFrame:
    """Write the mix of ``docs`` and count what it holds of each document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its
    source) and ``taken``: words in the written mix, copies included. Repeated
    rows come back as often, each with its own count.
    """
    planned = planned_copies(docs.select("doc_id", "text", "source"), weights, most, seed)
    # A document that the mix leaves out keeps one row, without its text, so that one table answers for all.
    written = stored(planned.withColumns({
        "text": F.when(F.col("mix_copies") > 0, F.col("text")),
        "_copy": F.explode(F.array_repeat(F.lit(0), F.greatest("mix_copies", F.lit(1)))),
    }).drop("_copy"), "mix")
    row = ["doc_id", "source", "mix_place", "mix_size", "mix_source_size", "mix_target"]
    return written.withColumn("_words", count_words("text")).groupBy(*row).agg(F.sum("_words").alias("taken")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), "taken")
