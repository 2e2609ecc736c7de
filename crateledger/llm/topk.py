"""Exact nearest vectors by inner product from an impact-ordered index.

Vectors are dealt into blocks. A block's index holds one posting per non-zero
component (vector, dimension, value), in segments of falling impact: the
highest power of two in the component's size. A search adds up the segments'
contributions from the highest impact down. What is left to add to a vector's
score is bounded by the lengths of the query and of the vector's unread
components, so after each segment the vectors that may still be among the best
are known. Once they are few, or no segment is left, they are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crateledger.llm.storage import stored

BLOCK = 8192
QUERY_BLOCK = 256
# Components are whole 256ths.
SCALE = 256
# Below this share of a block, exact scores are cheaper than another segment.
FEW = 0.02


def whole_components(vector: Column) -> Column:
    """floor(SCALE * x) of every component x; null if any is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def _matrix(vectors: list, dims: int) -> np.ndarray:
    out = np.zeros((len(vectors), dims), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _index_block(rows: pd.DataFrame) -> pd.DataFrame:
    """One block's posting segments, highest impact first."""
    rows = rows.drop_duplicates("vec_id").sort_values("vec_id")
    dims = max(map(len, rows["x"]))
    x = _matrix(rows["x"].tolist(), dims)
    at = np.flatnonzero(x)
    values = x.ravel()[at]
    impact = np.frexp(np.abs(values).astype(np.float64))[1]
    order = np.argsort(-impact, kind="stable")
    cuts = np.flatnonzero(np.diff(impact[order])) + 1
    return pd.DataFrame({
        "block": rows["block"].iloc[:1], "dims": dims, "ids": [rows["vec_id"].to_numpy().astype("<i8").tobytes()],
        "at": [at[order].astype("<i4").tobytes()], "values": [values[order].astype("<i8").tobytes()],
        "cuts": [np.append(cuts, len(order)).astype("<i4").tobytes()]})


def build_index(vectors: DataFrame, blocks: int) -> DataFrame:
    """The stored index of ``vectors`` (``vec_id``, ``x`` whole components)."""
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    return stored(dealt.groupBy("block").applyInPandas(
        _index_block, "block int, dims int, ids binary, at binary, values binary, cuts binary"), "vector-index")


def _search_block(index, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    ids, at = np.frombuffer(index.ids, "<i8"), np.frombuffer(index.at, "<i4")
    values, cuts = np.frombuffer(index.values, "<i8"), np.frombuffer(index.cuts, "<i4")
    n, dims = len(ids), index.dims
    wanted = np.zeros((len(queries), dims), dtype=np.int64)
    shared = min(dims, queries.shape[1])
    wanted[:, :shared] = queries[:, :shared]
    weights = wanted.astype(np.float64)
    lengths = np.sqrt((weights**2).sum(axis=1))
    itself = query_ids[:, None] == ids[None, :]
    unread = np.bincount(at // dims, weights=values.astype(np.float64) ** 2, minlength=n)
    whole = np.zeros((n, dims), dtype=np.int64)
    whole.ravel()[at] = values
    scores = np.zeros((len(queries), n))
    possible, start = ~itself, 0
    for end in cuts.tolist():
        segment = np.zeros((n, dims))
        segment.ravel()[at[start:end]] = values[start:end]
        scores += weights @ segment.T
        unread = np.maximum(0, unread - (segment**2).sum(axis=1))
        start = end
        # Rounding stays far below one, the smallest difference of two scores.
        slack = lengths[:, None] * np.sqrt(unread)[None, :] + 0.5
        low = np.where(itself, -np.inf, scores - slack)
        if n > k:
            kth = np.partition(low, n - k, axis=1)[:, n - k]
            possible = ~itself & (scores + slack >= kth[:, None])
        if possible.sum() <= max(k, FEW * n) * len(queries):
            break
    found = []
    for i, query_id in enumerate(query_ids.tolist()):
        members = np.flatnonzero(possible[i])
        exact = whole[members] @ wanted[i]
        best = np.lexsort((ids[members], -exact))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[members][best], "score": exact[best]}))
    return pd.concat(found)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with every other vector.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores go by smaller
    ``vec_id``. Vectors that are null or hold a null or non-finite component
    take no part. Repeated rows of a ``vec_id`` count once. Of vectors of
    different lengths, the missing components count as 0. Components up to
    2**20 in size give exact scores. Other columns are ignored.
    """
    whole = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_components(F.col("embedding")).alias("x"),
        is_query.alias("asks")).where(F.size("x") > 0)
    blocks = max(1, math.ceil(vectors.count() / block))
    index = build_index(whole.select("vec_id", "x"), blocks)
    asking = whole.where("asks").select("vec_id", "x")
    query_blocks = max(1, math.ceil(asking.count() / QUERY_BLOCK))
    packed = asking.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).alias("query_block")).agg(
        F.collect_list(F.struct("vec_id", "x")).alias("queries"))
    # Every block of queries meets every block of the index: few, large rows.
    meetings = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                asked = {q["vec_id"]: q["x"] for q in row.queries}
                dims = max(map(len, asked.values()))
                yield _search_block(row, np.array(list(asked), dtype=np.int64), _matrix(list(asked.values()), dims), k)

    # Spark estimates the meetings by the queries alone and would broadcast them
    # through the driver, where each query comes once for every block.
    candidates = meetings.hint("merge").join(index, "block").mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
