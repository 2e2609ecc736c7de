"""Flat files of token ids that a trainer maps into memory.

A folder holds, for each part, ``<part>.ids`` (unsigned integers, document
after document) and ``<part>.index`` (per document two 64-bit integers: its
doc_id and where its ids end in the part), and one ``manifest`` table with
each part's files, counts and base: the ids in all parts before it. Parts and
the documents in them are in ascending doc_id order.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crateledger.llm.storage import shuffle_partitions
from crateledger.llm.tokens import in_chunks, word_encoder

INDEX = np.dtype([("doc_id", "<i8"), ("end", "<u8")])


def _store(folder: str) -> tuple[FileSystem, str]:
    """The file system of ``folder`` and the path in it."""
    # Hadoop also writes local paths with a single slash.
    return FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", folder))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Write ``docs`` (``doc_id``, ``text``) to a new ``folder`` on shared storage.

    A null text counts as empty; every document ends with ``end_id``. Rows
    with the same doc_id are all written, one after the other. An empty table
    gives a manifest without parts. A task that is run again writes files of a
    new name; only files of finished tasks get into the manifest.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        batch = next(batches, None)
        if batch is None:
            return
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        name, doc_ids, counts = f"{part:06d}-{uuid.uuid4().hex}", [], []
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            while batch is not None:
                texts = batch["text"].tolist()
                for a, b in in_chunks(texts):
                    ids = [x + end for x in encoder.encode(texts[a:b])]
                    counts.append(np.array([len(x) // encoder.dtype.itemsize for x in ids], dtype="<u8"))
                    out.write(b"".join(ids))
                doc_ids.append(batch["doc_id"].to_numpy())
                batch = next(batches, None)
        index = np.empty(sum(map(len, counts)), dtype=INDEX)
        index["doc_id"], index["end"] = np.concatenate(doc_ids), np.cumsum(np.concatenate(counts))
        with store.open_output_stream(f"{path}/{name}.index") as out:
            out.write(index.tobytes())
        if len(index):
            yield pd.DataFrame({"part": [part], "name": [name], "width": [encoder.dtype.itemsize],
                                "docs": [len(index)], "ids": [int(index["end"][-1])]})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, "part int, name string, width int, docs long, ids long").write.parquet(f"{folder}/parts")
    # One row per part.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    docs.sparkSession.read.parquet(f"{folder}/parts").withColumn(
        "base", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` over its ids as unsigned 32-bit
    little-endian integers."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        mapped = isinstance(store, LocalFileSystem)
        for part in (row for batch in batches for row in batch.itertuples()):
            with store.open_input_stream(f"{path}/{part.name}.index") as f:
                index = np.frombuffer(f.read(), dtype=INDEX)
            file = f"{path}/{part.name}.ids"
            starts = np.concatenate([[0], index["end"][:-1]]).astype(np.int64)
            counts = index["end"].astype(np.int64) - starts
            with pa.memory_map(file) if mapped else store.open_input_file(file) as ids:
                sums = [zlib.crc32(np.frombuffer(ids.read_buffer(n * part.width), dtype=f"<u{part.width}").astype("<u4"))
                        for n in counts.tolist()]
            yield pd.DataFrame({"doc_id": index["doc_id"], "start": part.base + starts, "n_tokens": counts,
                                "ids_crc32": sums})

    parts = spark.read.parquet(f"{folder}/manifest")
    return parts.repartitionByRange(shuffle_partitions(parts), "part").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
