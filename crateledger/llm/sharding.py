"""Cut a corpus into shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, so equal texts lie side by
side, and then by a hash of their id. Splitters in that order are found by
counting: a first pass counts the bytes in coarse key ranges, later passes
only look into the ranges in which a splitter is still too far from its place.
A group of equal texts is cut only when no edge beside it is close enough.
Then every row goes to its shard in one exchange.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crateledger.llm.storage import set_aside, stored

ROW_BYTES = 16
# How far a splitter may lie from its place, as a share of a shard's bytes.
TOLERANCE = 0.005
# What one task writes of a shard.
TASK_BYTES = 256 << 20
# Rows of a shard are numbered in this many cells, so no task holds a shard.
CELLS = 256

# Ever finer prefixes of the key: of the text's hash, then of the id's hash.
LEVELS: list[list[str]] = [
    ["shiftright(_text, 52)"],
    ["shiftright(_text, 40)"],
    ["_text"],
    ["_text", "shiftright(_id, 52)"],
    ["_text", "shiftright(_id, 40)"],
    ["_text", "_id", "doc_id"],
]


def _prefix(level: int) -> Column:
    return F.struct(*[F.expr(e).alias(f"k{i}") for i, e in enumerate(LEVELS[level])])


def _constant(key: tuple) -> Column:
    return F.struct(*[F.lit(v).cast("long").alias(f"k{i}") for i, v in enumerate(key)])


def find_splitters(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, tuple]]:
    """``shards - 1`` splitters as (level, last key before the cut).

    The driver gets sums for at most 4096 ranges per open splitter and pass.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    wanted = {i: total * i / shards for i in range(1, shards)}
    slack, found = tolerance * total / shards, {}
    # The range each open splitter lies in, with the bytes before it.
    open_ranges: dict[tuple | None, int] = {None: 0}
    inside: dict[int, tuple | None] = dict.fromkeys(wanted)
    for level in range(len(LEVELS)):
        rows = keyed
        if level:
            rows = keyed.where(reduce(lambda a, b: a | b, [_prefix(level - 1) == _constant(k) for k in open_ranges]))
        parent = _prefix(level - 1) if level else F.lit(None)
        counted = rows.groupBy(parent.alias("parent"), _prefix(level).alias("key")).agg(F.sum("size").alias("n")).collect()
        ranges: dict[tuple | None, list] = {}
        for row in counted:
            ranges.setdefault(tuple(row.parent) if level else None, []).append((tuple(row.key), row.n))
        edges = {}
        for parent_key, children in ranges.items():
            children.sort()
            ends = list(accumulate((n for _, n in children), initial=open_ranges[parent_key]))
            edges[parent_key] = list(zip([k for k, _ in children], ends, ends[1:]))
        still = {}
        for i, parent_key in inside.items():
            here = next((e for e in edges.get(parent_key, []) if e[2] >= wanted[i]), None)
            if here is None:
                continue
            key, before, after = here
            last = level == len(LEVELS) - 1
            if after - wanted[i] <= (slack if not last else wanted[i] - before):
                found[i] = (level, key)
            elif wanted[i] - before <= slack or last:
                found[i] = (level, key, "before")
            else:
                still[i] = (key, before)
        open_ranges = {key: before for key, before in still.values()}
        inside = {i: key for i, (key, _) in still.items()}
        if not inside:
            break
    return [found[i] for i in sorted(found)]


def keyed_documents(docs: DataFrame) -> DataFrame:
    """Key, size and checksum of each document, stored for the counting passes."""
    text = F.coalesce("text", F.lit(""))
    return stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("_text"),
        F.xxhash64("doc_id").alias("_id")), "shard-keys")


def shard_number(splitters: list[tuple]) -> Column:
    """The shard of a keyed row: how many splitters lie before it."""
    past = [
        (_prefix(s[0]) >= _constant(s[1])) if len(s) == 3 else (_prefix(s[0]) > _constant(s[1])) for s in splitters]
    return reduce(lambda a, b: a + b, [p.cast("int") for p in past], F.lit(0))


def write_shards(docs: DataFrame, path: str, shards: int = 40, tolerance: float = TOLERANCE) -> None:
    """Write whole documents (``doc_id``, ``text``) to ``path``/shard=N/ after one exchange of the texts.

    A null text counts as empty. Shards may be empty when there are few
    documents. Other columns are kept, but an input column ``shard`` is
    replaced by the new number.
    """
    keyed = keyed_documents(docs)
    splitters = find_splitters(keyed, shards, tolerance)
    # Each shard is written by as many tasks as its bytes need.
    parts = 1 + (keyed.agg(F.sum("size")).first()[0] or 0) // (shards * TASK_BYTES)
    kept, names = set_aside(docs.drop("shard"), {"doc_id", "text"})
    placed = kept.withColumns({"_text": F.xxhash64(F.coalesce("text", F.lit(""))), "_id": F.xxhash64("doc_id")}).withColumn(
        "shard", shard_number(splitters))
    task = F.col("shard") * parts + F.pmod("_id", F.lit(parts)).cast("int")
    placed.repartitionById(shards * parts, task).select(*names, "shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """What written shards hold: one row per document, numbered within its shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and 16 for the row),
    ``text_crc32``, ``shard`` and ``slot``, which has no gaps in a shard.
    Shards of an empty table give an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    found = spark.read.schema("doc_id long, text string, shard int").parquet(path).select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("_cell"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards x CELLS rows.
    starts = found.groupBy("shard", "_cell").agg(F.count(F.lit(1)).alias("_n")).select(
        "shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    in_cell = Window.partitionBy("shard", "_cell").orderBy("doc_id", "text_crc32")
    return found.join(starts, ["shard", "_cell"]).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("_first") + F.row_number().over(in_cell) - 1).cast("long").alias("slot"))
