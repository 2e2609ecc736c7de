"""Ranks and dense keys that stay distributed when one group is huge.

A plain ``Window.partitionBy(keys)`` sends every row of a key to one task, and
a window with no partition sends the whole table to one task. Dense keys here
use one plan for tables of any size, and so do duplicate groups that are too
large for a task:

* the rows are range-partitioned on (group, order, row id), so one group can
  span many tasks, and stored with their position in their partition;
* a table of (group, partition) counts gives each partition's offset within
  the group, and offset + position is the row number.

The sorted rows are read twice (for the counts and for the numbers). Row ids
taken from physical order, and the range bounds Spark samples, can differ
between two evaluations, so both reads start from the same stored rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crateledger.session import new_run_dir

_ROW = "_cl_row"
_PID = "_cl_pid"
_POS = "_cl_pos"
_HASH = "_cl_hash"
# Bits of the map of repeated keys: 16 MB at most, sent to every executor.
_BITS = 1 << 27
# Rows that a task sorts or sums at a time where their number is known.
ROWS_PER_TASK = 500_000


def _sort_cols(keys: list[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def row_number_split(df: DataFrame, keys: list[str], order: list[Column], out: str, partitions: int | None = None,
                     count_col: str | None = None) -> DataFrame:
    """Row number within ``keys`` by ``order``, and the group's size as ``count_col``.

    Without ``partitions`` Spark picks their number from the measured size.
    Rows equal in every order column are numbered in arbitrary order; they are
    interchangeable, so the numbered multiset does not depend on it.
    """
    spark = df.sparkSession
    ordering = _sort_cols(keys) + list(order) + [F.col(_ROW).asc()]
    tagged = df.withColumn(_ROW, F.monotonically_increasing_id())
    ranged = tagged.repartitionByRange(*([partitions] if partitions else []), *ordering)
    path = f"{new_run_dir(spark, 'ranked')}/rows"
    ranged.sortWithinPartitions(*ordering).drop(_ROW).withColumns({
        _PID: F.spark_partition_id(), _POS: F.monotonically_increasing_id()}).write.parquet(path)
    ranged = spark.read.parquet(path)
    gk = [f"_cl_g{i}" for i in range(len(keys))]
    parts = ranged.groupBy(*[F.col(k).alias(g) for k, g in zip(keys, gk)], F.col(_PID).alias("_cl_p")).agg(
        F.min(_POS).alias("_cl_first"), F.count(F.lit(1)).alias("_cl_n")
    )
    # A group has at most one row per partition here.
    group = Window.partitionBy(*gk)
    before = group.orderBy("_cl_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *gk, "_cl_p", "_cl_first", F.coalesce(F.sum("_cl_n").over(before), F.lit(0)).alias("_cl_off"),
        F.sum("_cl_n").over(group).alias("_cl_all"))
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(g)) for k, g in zip(keys, gk)], F.col(_PID) == F.col("_cl_p"))
    return ranged.join(offsets, on, "inner").select(
        *df.columns, (F.col("_cl_off") + F.col(_POS) - F.col("_cl_first") + 1).cast("int").alias(out),
        *([F.col("_cl_all").cast("long").alias(count_col)] if count_col else []))


def _mark_copies(df: DataFrame, repeated: DataFrame) -> DataFrame:
    """``df`` with ``_cl_copy``: whether its key hash may be one of ``repeated``.

    The hashes are sent to all tasks as bitmaps of a fixed size in all. They
    mark every repeated key, and a few others that share a bit with one.
    """
    slot = F.pmod(F.col(_HASH), F.lit(_BITS))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    bitmaps = repeated.groupBy(bucket.alias("_cl_bucket")).agg(F.bitmap_construct_agg(bit).alias("_cl_bitmap"))
    # As whole numbers of eight bytes, the first byte highest, a bit is found faster than in a binary.
    words = F.expr("transform(sequence(0, 511), i -> cast(conv(hex(substring(_cl_bitmap, 8 * i + 1, 8)), 16, -10) as bigint))")
    bitmaps = F.broadcast(bitmaps.select("_cl_bucket", words.alias("_cl_words")))
    is_set = F.expr("(_cl_words[cast(_cl_bit div 64 as int)] >> cast(56 - _cl_bit % 64 div 8 * 8 + _cl_bit % 8 as int)) & 1 = 1")
    return df.withColumn("_cl_bit", bit).join(bitmaps, bucket == F.col("_cl_bucket"), "left").withColumn(
        "_cl_copy", F.coalesce(is_set, F.lit(False))).drop("_cl_bucket", "_cl_words", "_cl_bit")


def with_keys_like(df: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``keys`` are in ``wanted``, and a few others.

    Narrows a large ``df`` where it is read, before a join that is exact.
    """
    key_hash = F.xxhash64(*keys).alias(_HASH)
    return _mark_copies(df.select("*", key_hash), wanted.select(key_hash)).where("_cl_copy").select(*df.columns)


def rank_duplicates(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "dup_rank",
                    count_col: str = "dup_count", hot_rows: int | None = None, partitions: int | None = None) -> DataFrame:
    """Keep every row; add its rank and its group's size within ``keys``.

    NULL keys form one group. With ``hot_rows``, only rows whose key is
    repeated are shuffled and sorted: one window ranks their groups, but those
    above ``hot_rows`` rows are spread over many tasks. ``df`` is read several
    times then.
    """
    w = Window.partitionBy(*keys)
    by_window = {
        rank_col: F.row_number().over(w.orderBy(*order)).cast("int"),
        count_col: F.count(F.lit(1)).over(w).cast("long"),
    }
    if hot_rows is None:
        return df.withColumns(by_window)
    # Keys are counted by their hash. Keys that share one only take a longer
    # way: ranks and sizes always come from the keys themselves.
    hashed = df.withColumn(_HASH, F.xxhash64(*keys))
    path = f"{new_run_dir(df.sparkSession, 'repeated-keys')}/keys"
    hashed.groupBy(_HASH).agg(F.count(F.lit(1)).alias("_cl_seen")).where(F.col("_cl_seen") > 1).write.parquet(path)
    repeated = df.sparkSession.read.parquet(path)
    largest = repeated.agg(F.max("_cl_seen")).first()[0]
    alone = {rank_col: F.lit(1).cast("int"), count_col: F.lit(1).cast("long")}
    if largest is None:
        return df.withColumns(alone)
    marked = _mark_copies(hashed, repeated)
    out = [*df.columns, rank_col, count_col]
    single = marked.where(~F.col("_cl_copy")).withColumns(alone).select(*out)
    copies = marked.where("_cl_copy")
    if largest <= hot_rows:
        return single.unionByName(copies.withColumns(by_window).select(*out))
    hot = F.broadcast(repeated.where(F.col("_cl_seen") > hot_rows).select(_HASH))
    ranked = copies.join(hot, _HASH, "left_anti").withColumns(by_window).select(*out)
    split = row_number_split(copies.join(hot, _HASH, "left_semi").select(*df.columns), keys, order, rank_col, partitions, count_col)
    return single.unionByName(ranked).unionByName(split)


def dense_keys(df: DataFrame, key: str, out: str, partitions: int | None = None) -> DataFrame:
    """Number distinct non-NULL values of ``key`` 1..n in ascending order."""
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = row_number_split(distinct, [], [F.col(key).asc()], out, partitions)
    return numbered.withColumn(out, F.col(out).cast("long"))


def rank_split(df: DataFrame, keys: list[str], order: list[Column], order_cols: list[str], out: str,
               partitions: int | None = None, hot_rows: int = 2_000_000, values: DataFrame | None = None) -> DataFrame:
    """SQL RANK within ``keys``: equal values share a rank, gaps follow.

    ``order`` sorts the one number in ``order_cols``. A window ranks each group
    of up to ``hot_rows`` rows. A larger one, the whole table if there are no
    ``keys``, and with ``partitions`` every group is cut at quantiles of the
    number: its pieces are ranked apart and the rows of earlier pieces added.
    Rows equal to a quantile are a piece that any number of tasks may share, so
    a very frequent value does no harm.

    ``values`` holds the keys and numbers of ``df``, for a ``df`` that is
    costly to read several times.
    """
    number, = order_cols
    values = (df if values is None else values).select(*keys, number)
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cl_n"))
    sizes = sizes.where(F.col("_cl_n") > (0 if partitions or not keys else hot_rows))
    largest = sizes.agg(F.max("_cl_n")).first()[0]
    if largest is None:
        return df.withColumn(out, F.rank().over(Window.partitionBy(*keys).orderBy(*order)).cast("int"))
    pieces = partitions or max(8, -(-4 * largest // hot_rows))
    gk = [f"_cl_g{i}" for i in range(len(keys))]
    same_group = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(g)) for k, g in zip(keys, gk)], F.lit(True))
    group = [F.col(k).alias(g) for k, g in zip(keys, gk)]
    # Quantiles are found as doubles; where exactly they cut does not matter.
    cuts = F.percentile_approx(F.col(number).cast("double"), [i / pieces for i in range(1, pieces)], 10 * pieces)
    cuts = F.coalesce(F.array_distinct(cuts.cast(f"array<{dict(values.dtypes)[number]}>")), F.array())
    large = F.broadcast(sizes.select(*group))
    cuts = F.broadcast(values.join(large, same_group).groupBy(*gk).agg(cuts.alias("_cl_cuts")))

    def in_pieces(rows: DataFrame) -> DataFrame:
        """Odd pieces and -1, for NULL, hold one value each; small groups are piece 0."""
        below = F.size(F.filter("_cl_cuts", lambda cut: cut < F.col(number)))
        piece = F.when(F.col("_cl_cuts").isNull(), 0).when(F.col(number).isNull(), -1).otherwise(
            2 * below + F.array_contains("_cl_cuts", F.col(number)).cast("int"))
        return rows.join(cuts, same_group, "left").withColumn("_cl_piece", piece).drop(*gk, "_cl_cuts")

    counts = in_pieces(values).groupBy(*keys, "_cl_piece").agg(F.min(number).alias(number), F.count(F.lit(1)).alias("_cl_n"))
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(counts.withColumn("_cl_off", F.sum("_cl_n").over(before)).where(F.col("_cl_off") > 0).select(
        *group, F.col("_cl_piece").alias("_cl_p"), "_cl_off"))
    spread = F.when(F.col("_cl_piece") % 2 != 0, F.pmod(F.xxhash64(*df.columns), F.lit(pieces))).otherwise(0)
    rank = F.rank().over(Window.partitionBy(*keys, "_cl_piece", "_cl_spread").orderBy(*order))
    ranked = in_pieces(df).withColumn("_cl_spread", spread).withColumn("_cl_rank", rank)
    return ranked.join(offsets, same_group & (F.col("_cl_piece") == F.col("_cl_p")), "left").select(
        *df.columns, (F.col("_cl_rank") + F.coalesce("_cl_off", F.lit(0))).cast("int").alias(out))


def tasks_for(table: DataFrame) -> int:
    """How many tasks share the rows of a stored table, with about ``ROWS_PER_TASK`` each.

    Spark sizes tasks by compressed bytes, so that rows which compress well can
    fill a task's memory. Rows of a stored table are counted from its files' footers.
    """
    return max(-(-table.count() // ROWS_PER_TASK), table.sparkSession.sparkContext.defaultParallelism)


def top_one(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per group by ``order`` via a window limited to one row.

    Spark plans ``row_number() == 1`` as a group limit applied before and
    after the shuffle, so a large group is cut down map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_cl_top", F.row_number().over(w)).where(F.col("_cl_top") == 1).drop("_cl_top")
