"""Pack documents into training sequences: concatenate and cut.

Every document's token ids are written once, with the tokens before it in its
partition. The partitions' totals, summed in order, give each partition its
place in one long stream, which is cut into windows of fixed length. A window
over a partition's edge has pieces from both sides; pieces carry their
sequence and place, so only the last window has padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crateledger.llm.storage import stored
from crateledger.llm.tokens import in_chunks, word_encoder

WINDOW = 1024
END_ID = 0


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids with its place in its partition, stored."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, before = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in in_chunks(texts):
                ids = [x + end for x in encoder.encode(texts[a:b])]
                counts = np.array([len(x) // encoder.dtype.itemsize for x in ids], dtype=np.int64)
                starts = before + np.cumsum(counts) - counts
                before += int(counts.sum())
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].to_numpy(), "part": part, "before": starts,
                                    "tokens": counts, "width": encoder.dtype.itemsize, "ids": ids})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.mapInPandas(
        encode, "doc_id long, part int, before long, tokens long, width int, ids binary"), "tokens")


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID,
         keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document (``doc_id``, ``text``) in a sequence.

    ``start`` and ``length`` place the piece in its document, ``sequence_id``
    and ``offset`` in the packed output; ``ids`` holds its ids as unsigned
    32-bit little-endian integers, if kept. A null text counts as empty and
    has only the end id. Repeated documents are packed as often as they occur.
    An empty table gives no pieces. Other columns are ignored.
    """
    tokens = tokenized(docs, tokenizer, end_id)
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per input partition.
    bases = tokens.groupBy("part").agg(F.sum("tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(in_order), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("at"), "width", "ids")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, at, width, raw in zip(batch["doc_id"], batch["at"], batch["width"], batch["ids"]):
                ids = np.frombuffer(raw, dtype=f"<u{width}").astype("<u4")
                edges = [0, *range(window - at % window, len(ids), window), len(ids)]
                for start, end in zip(edges, edges[1:]):
                    piece = ids[start:end].tobytes()
                    rows.append((doc_id, start, end - start, zlib.crc32(piece), len(ids), (at + start) // window,
                                 (at + start) % window) + ((piece,) if keep_ids else ()))
            yield pd.DataFrame(rows, columns=names)

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids binary" * keep_ids)
    names = [part.split()[0] for part in schema.split(", ")]
    return placed.mapInPandas(cut, schema)
