"""How the wording of each source departs from its language and from its other sources.

Terms are weighed by their share of a source's words and of the language's. Of
two terms, the one that the source uses at least as often and the language at
most as often, and that comes first in UTF-8, always ranks first. A term with
ten such terms before it can't be among the ten most telling ones, so each
partition keeps only its skyband, the terms with fewer. Skybands of one source
are merged the same way, and what remains is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crateledger.llm.storage import stored

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Counts of this many terms are summed in a Python worker before they are passed on.
HELD_TERMS = 300_000
# Rows that wait in a Python worker before they are reduced to skybands.
HELD_ROWS = 200_000
# Terms compared at once with those of the skyband so far: at first and at most.
CHUNKS = 64, 4096

# Lower-cases A to Z and turns the ASCII characters that separate terms into blanks.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``count`` of each ``term`` per ``lang`` and ``source``, and the ``docs`` that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders = defaultdict(Counter), defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for group, terms in counts.items():
                held = holders[group]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group[0]] * len(terms), pa.string()), pa.array([group[1]] * len(terms), pa.string()),
                     pa.array([t.decode() for t in terms], pa.string()), pa.array(terms.values(), pa.int64()),
                     pa.array([held[t] for t in terms], pa.int64())], ["lang", "source", "term", "count", "docs"])
            counts.clear()
            holders.clear()

        for batch in batches:
            groups = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            texts = batch.column("text").cast(pa.large_binary())
            # Group by group, so that the counts in use stay in the processor's cache.
            for i in sorted(range(len(groups)), key=groups.__getitem__):
                terms = texts[i].as_py().translate(LETTERS).split()
                counts[groups[i]].update(terms)
                holders[groups[i]].update(set(terms))
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield from passed_on()
        yield from passed_on()

    found = docs.mapInArrow(run, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def divided(part, whole):
    """A billion times ``part / whole``, rounded down, three digits at a time: whole numbers of 64 bits hold every step."""
    result = 0
    for _ in range(3):
        part = part * 1000
        result = result * 1000 + quotient(part, whole)
        part = part % whole
    return result


def quotient(part, whole):
    return F.call_function("div", part, whole) if isinstance(part, Column) else part // whole


def share(count, total, terms):
    """A term's smoothed share of all words, in billionths, from 1. Takes columns or arrays."""
    return 1 + divided(count + 2, total + 2 * terms)


def skyband(count: np.ndarray, lang_count: np.ndarray, term: np.ndarray, fewer_than: int) -> np.ndarray:
    """Places of the terms that fewer than ``fewer_than`` others dominate.

    One term dominates another by a count as high or higher, a language's count
    as low or lower, and an earlier text.
    """
    text_rank = np.empty(len(term), dtype=np.int64)
    text_rank[pc.sort_indices(pa.array(term, pa.string())).to_numpy()] = np.arange(len(term))
    order = np.lexsort((text_rank, lang_count, -count))
    # A dominating term comes earlier in this order, and enough of them are in the skyband themselves.
    kept = np.empty(0, dtype=np.int64)
    size, start = CHUNKS[0], 0
    while start < len(order):
        chunk = order[start : start + size]
        start, size = start + size, min(2 * size, CHUNKS[1])

        def dominated(places: np.ndarray, by: np.ndarray) -> np.ndarray:
            return ((lang_count[by] <= lang_count[places, None]) & (text_rank[by] < text_rank[places, None])).sum(axis=1)

        before = dominated(chunk, kept)
        chunk, before = chunk[before < fewer_than], before[before < fewer_than]
        fresh: list[int] = []
        for place, n in zip(chunk.tolist(), before.tolist()):
            if n + dominated(np.array([place]), np.array(fresh, dtype=np.int64))[0] < fewer_than:
                fresh.append(place)
        kept = np.concatenate([kept, np.array(fresh, dtype=np.int64)])
    return kept


def skybands(terms: DataFrame, fewer_than: int) -> DataFrame:
    """The rows of ``terms`` in the skyband of their ``lang`` and ``source``, for each partition by itself."""

    def reduced(held: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat([rows.iloc[skyband(
            rows["count"].to_numpy(), rows["lang_count"].to_numpy(), rows["term"].to_numpy(dtype=object), fewer_than)]
            for _, rows in pd.concat(held).groupby(["lang", "source"], sort=False)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows, limit = [], 0, HELD_ROWS
        for batch in batches:
            if len(batch):
                held.append(batch)
                rows += len(batch)
            if rows > limit:
                held = [reduced(held)]
                rows = len(held[0])
                limit = max(HELD_ROWS, 2 * rows)
        if held:
            yield reduced(held)

    return terms.mapInPandas(run, terms.schema)


def distances(shares: np.ndarray) -> np.ndarray:
    """Sums over all columns of ``(p - q)² // (p + q)``, for each two rows of ``shares``."""
    sums = np.zeros((len(shares), len(shares)), dtype=np.int64)
    for i, own in enumerate(shares):
        sums[i, i + 1 :] = ((own - shares[i + 1 :]) ** 2 // (own + shares[i + 1 :])).sum(axis=1)
    return sums + sums.T


def pair_distances(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value`` for all sources of a language.

    ``sources`` has a row for each source. Each term becomes one row of its
    counts; partitions turn them into shares and sum the distances, and only
    sums are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                totals = np.array(rows.column("totals")[0].as_py())
                counts = np.zeros((len(totals), len(rows)), dtype=np.int64)
                places, found = rows.column("places"), rows.column("counts")
                term = np.repeat(np.arange(len(rows)), places.value_lengths().to_numpy())
                counts[places.flatten().to_numpy(), term] = found.flatten().to_numpy()
                shares = share(counts, totals[:, None], rows.column("terms")[0].as_py())
                sums[lang] = sums.get(lang, 0) + distances(shares)
        for lang, values in sums.items():
            one, other = np.nonzero(~np.eye(len(values), dtype=bool))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(one), pa.string()), pa.array(one, pa.int32()), pa.array(other, pa.int32()),
                 pa.array(values[one, other], pa.int64())], ["lang", "one", "other", "value"])

    langs = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.max("terms").alias("terms"))
    names = langs.select("lang", F.posexplode("sources").alias("place", "s")).select("lang", "place", "s.source")
    cells = kept.join(names, ["lang", "source"]).groupBy("lang", "term").agg(F.collect_list(F.struct("place", "count")).alias("cells"))
    counts = cells.join(langs, "lang").select(
        "lang", F.col("cells.place").alias("places"), F.col("cells.count").alias("counts"), F.col("sources.total").alias("totals"), "terms")
    sums = counts.mapInArrow(run, "lang string, one int, other int, value long").groupBy("lang", "one", "other").agg(
        F.sum("value").alias("value"))
    pairs = names.withColumnRenamed("place", "one").join(
        names.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), "lang").where("one <> other")
    return pairs.join(sums, ["lang", "one", "other"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """What sets each source of a language apart.

    ``docs`` has ``text``, ``lang`` and ``source``, null ones as empty; other
    columns are ignored, and repeated rows count each. Terms are runs of
    letters (ASCII ones and all non-ASCII characters), lower-cased as far as A
    to Z; those in at least ``least_documents`` documents of a language count.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:
    for part ``pair`` every other source of the language with its distance, for
    part ``term`` up to ``top`` terms that the source uses more than the
    language does. Equal values are ranked by the item's UTF-8. An empty table
    has no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(term_counts(docs), "term-counts")
    known = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= least_documents).drop("docs")
    kept = stored(counts.drop("docs").join(known, ["lang", "term"]), "kept-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_distinct("term").alias("terms"))
    sources = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").na.fill(0), "sources")

    # What dominates a term used more than in the language is used more as well, so the others can go first.
    terms = kept.join(sources, ["lang", "source"]).withColumns(
        {"p": share(F.col("count"), F.col("total"), F.col("terms")), "q": share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))}).where("p > q").select(
        "lang", "source", "term", "count", "lang_count", "p", "q")
    terms = skybands(skybands(terms, top).repartition("lang", "source"), top).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    pairs = pair_distances(kept, sources).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return terms.withColumn("rank", rank).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", rank))
