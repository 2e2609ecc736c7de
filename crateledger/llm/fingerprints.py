"""Context-triggered piecewise hashes of documents.

A hash of the last seven bytes rolls over the text; where it hits a fixed
remainder, a piece ends. Each piece gives one letter, so an edit changes only
the letters near it. The block size sets how often pieces end, and grows with
the text. A fingerprint is ``size:letters:letters``, the second letters at
twice the block size; two fingerprints are compared where block sizes meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateledger.llm.storage import shuffle_partitions

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
SMALLEST_BLOCK = 3
MOST_LETTERS = 64
FEWEST_LETTERS = 16
SEEN_BYTES = 7
# Fingerprints without a common run this long are unlike; shorter ones need all letters.
COMMON_RUN = 4
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the last seven bytes at every byte."""
    value = np.zeros(len(data), dtype=np.uint64)
    factor = 1
    for back in range(min(SEEN_BYTES, len(data))):
        factor = factor * 0x01000193 % (1 << 32)
        value[back:] += (data[: len(data) - back].astype(np.uint64) + np.uint64(1)) * np.uint64(factor)
    value *= SPREAD
    return value >> np.uint64(32)


def _letters(rolled: np.ndarray, block: int) -> str:
    """One letter per piece; what follows the last end is a piece too.

    Runs of one letter are cut to three, so that repetitive texts keep letters
    for their other parts.
    """
    ends = np.flatnonzero(rolled % np.uint64(block) == block - 1)
    starts = np.concatenate([[0], ends + 1])
    starts = starts[starts < len(rolled)]
    if not len(starts):
        return ""
    sums = np.add.reduceat(rolled * rolled + rolled, starts) * SPREAD
    letters = LETTERS[(sums >> np.uint64(58)).astype(np.intp)]
    repeated = np.zeros(len(letters), dtype=bool)
    repeated[3:] = (letters[3:] == letters[2:-1]) & (letters[3:] == letters[1:-2]) & (letters[3:] == letters[:-3])
    return letters[~repeated].tobytes().decode()


def fingerprint(text: str) -> str:
    """The fingerprint of a whole text; ``3::`` for an empty one."""
    rolled = _rolling(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8))
    block = SMALLEST_BLOCK
    while block * MOST_LETTERS < len(rolled):
        block *= 2
    letters = _letters(rolled, block)
    while len(letters) > MOST_LETTERS:
        block *= 2
        letters = _letters(rolled, block)
    while len(letters) < FEWEST_LETTERS and block > SMALLEST_BLOCK:
        finer = _letters(rolled, block // 2)
        if len(finer) > MOST_LETTERS:
            break
        block, letters = block // 2, finer
    return f"{block}:{letters}:{_letters(rolled, 2 * block)}"


def _alike(a: str, b: str) -> float:
    """1 less the edit distance (insert or delete a letter) over all letters."""
    if a == b:
        return 1.0
    run = min(COMMON_RUN, len(a), len(b))
    if not run or {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(
            b[i : i + run] for i in range(len(b) - run + 1)):
        return 0.0
    # Longest common subsequence, a row of the edit table in one integer.
    where: dict[str, int] = {}
    for i, letter in enumerate(a):
        where[letter] = where.get(letter, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for letter in b:
        match = row & where.get(letter, 0)
        row = (row + match | row - match) & every
    common = len(a) - row.bit_count()
    return 2 * common / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1; 0 if their block sizes don't meet."""
    if a == b:
        return 1.0
    (size_a, fine_a, coarse_a), (size_b, fine_b, coarse_b) = a.split(":"), b.split(":")
    if size_a == size_b:
        return max(_alike(fine_a, fine_b), _alike(coarse_a, coarse_b) if min(len(coarse_a), len(coarse_b)) > 7 else 0.0)
    if int(size_a) == 2 * int(size_b):
        return _alike(fine_a, coarse_b)
    if int(size_b) == 2 * int(size_a):
        return _alike(coarse_a, fine_b)
    return 0.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """``fingerprint`` of each document (``doc_id``, ``text``); null counts as empty."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        mark, "doc_id long, fingerprint string")


def with_following(docs: DataFrame, compare, schema: str) -> DataFrame:
    """``compare(doc_id, text, next_text)`` for each document and the next one.

    Documents are in descending doc_id order and the first follows the last.
    Texts are exchanged once: ids are cut into ranges, and the first document
    of a range is also sent, as a boundary row, to the range before it.
    """
    parts = shuffle_partitions(docs)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = sorted(set(texts.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    # Ranges count up while ids count down.
    number = F.lit(0)
    if cuts:
        edges = F.array(*[F.lit(int(c)).cast("long") for c in cuts])
        number = F.size(F.filter(edges, lambda c: c >= F.col("doc_id")))
    ranged = texts.withColumn("range", number.cast("int"))
    # At most one row per range.
    heads = ranged.groupBy("range").agg(F.max("doc_id").alias("head")).orderBy("range").collect()
    before = {row["head"]: heads[i - 1]["range"] for i, row in enumerate(heads)}
    sent = F.lit(None).cast("int")
    if before:
        sent = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("doc_id"))
    places = F.array(F.struct(F.col("range").alias("to"), F.lit(0).alias("edge")),
                     F.struct(sent.alias("to"), F.lit(1).alias("edge")))
    dealt = ranged.select("doc_id", "text", F.explode(F.filter(places, lambda p: p["to"].isNotNull())).alias("p")).select(
        "doc_id", "text", "p.to", "p.edge")
    ordered = dealt.repartitionByRange(parts, "to").sortWithinPartitions("to", "edge", F.desc("doc_id"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, to, edge in zip(batch["doc_id"], batch["text"], batch["to"], batch["edge"]):
                if last is not None and last[2] == to and not last[3]:
                    rows.append(compare(last[0], last[1], text))
                last = (doc_id, text, to, edge)
            yield pd.DataFrame(rows, columns=names)

    names = [part.split()[0] for part in schema.split(", ")]
    return ordered.mapInPandas(run, schema)


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def edit_robustness(docs: DataFrame) -> DataFrame:
    """How well fingerprints know a text again after its last third changed.

    Per document: its fingerprint, that of the edited text, and the likeness
    of the first to the second (``near_edited``) and to the next document's
    fingerprint (``near_next``). Null texts count as empty; a single document
    is its own next one; an empty table gives no rows.
    """
    memory: dict[str, str] = {}

    def compare(doc_id: int, text: str, following: str) -> tuple:
        changed = edited(text, following)
        own = memory.pop("next", None) if memory.get("text") == text else None
        own = own or fingerprint(text)
        after, changed_print = fingerprint(following), fingerprint(changed)
        memory.update(text=following, next=after)
        return (doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), own,
                changed_print, likeness(own, changed_print), likeness(own, after))

    return with_following(
        docs, compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")
