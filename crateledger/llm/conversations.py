"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn before turns of user
and assistant by turns. Rows can be kept, given another role, or deleted, and
empty rows inserted. The rows read so far and the last role span a lattice whose
arcs are these edits. The auction algorithm finds its shortest paths: a path is
extended along its cheapest arc, or drops its last node after raising that
node's price, until it meets a node whose price is final. Final prices show
which arcs lie on cheapest paths, and of those the alphabetically first is taken.

Long conversations are cut into blocks of turns. Each block is solved for all
roles it can begin and end with, and the blocks' costs are chained.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crateledger.llm.storage import stored

# A block holds the rows of this many turn numbers.
BLOCK_TURNS = 512
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 40

# The last role of the repaired rows: none yet, system, user or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The role that an inserted or relabelled row gets.
TURN = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
# What ends a conversation after its last row: inserted turns.
ENDING = {NONE: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}

BLANK = " \t\n\x0b\f\r"


def arcs(steps: str, node: tuple[int, int]) -> list[tuple[str, int, tuple[int, int]]]:
    """The edits at a node (rows read, last role), alphabetically: letter, cost and next node.

    A step is ``-`` for a row that must be deleted, or a role's initial, as a
    capital if the row is truncated.
    """
    row, role = node
    step = steps[row]
    found = [("D", DELETE, (row + 1, role)), ("I", INSERT, (row, TURN[role]))]
    if step != "-":
        extra = TRUNCATED if step.isupper() else 0
        if (role, step.lower()) in NEXT:
            found.append(("K", extra, (row + 1, NEXT[role, step.lower()])))
        found.append(("R", RELABEL + extra, (row + 1, TURN[role])))
    return found


def final_prices(steps: str, last: int) -> dict[tuple[int, int], int]:
    """Each node's least cost to the end of ``steps`` with the role ``last``, by auction."""
    end = len(steps)
    prices = defaultdict(int, {(end, role): 0 if role == last else NEVER for role in range(4)})
    # No edit leads back to an earlier kind of role, so these never get there.
    final = set(prices) | {(row, role) for row in range(end) for role in range(4) if min(role, USER) > min(last, USER)}
    for node in final - set(prices):
        prices[node] = NEVER
    for row in range(end - 1, -1, -1):
        for role in range(4):
            path = [(row, role)]
            while path[-1] not in final:
                node = path[-1]
                cost, nearest = min((cost + prices[other], other) for _, cost, other in arcs(steps, node))
                cost = min(cost, NEVER)
                if prices[node] < cost:
                    prices[node] = cost
                    if len(path) > 1:
                        path.pop()
                elif cost == NEVER:
                    break
                else:
                    path.append(nearest)
            final.update(path)
    return prices


@lru_cache(maxsize=20_000)
def block_edits(steps: str) -> tuple[tuple[int, str], ...]:
    """For each first and last role (4 * first + last), the least cost and its alphabetically first edits."""
    found = [(NEVER, "")] * 16
    for last in range(4):
        prices = final_prices(steps, last)
        for first in range(4):
            node, letters = (0, first), []
            if prices[node] >= NEVER:
                continue
            while node[0] < len(steps):
                letter, node = next(
                    (letter, other) for letter, cost, other in arcs(steps, node) if prices[node] == cost + prices[other])
                letters.append(letter)
            found[4 * first + last] = prices[0, first], "".join(letters)
    return tuple(found)


def chained(blocks: list[tuple[list[int], list[int]]]) -> tuple[int, list[int]]:
    """The least cost of a conversation and the role before each block and at the end.

    Each block has 16 costs and the alphabetical places of their edits. Edits
    with different last roles differ before either ends, so equal costs are
    settled within the block.
    """
    after = [INSERT * len(ENDING[role]) for role in range(4)]
    choices = []
    for costs, places in reversed(blocks):
        best = [min((costs[4 * first + last] + after[last], places[4 * first + last], last) for last in range(4)) for first in range(4)]
        choices.append([last for _, _, last in best])
        after = [min(cost, NEVER) for cost, _, _ in best]
    roles = [NONE]
    for choice in reversed(choices):
        roles.append(choice[roles[-1]])
    return after[NONE], roles


def repaired(roles: list[str], texts: list[str], edits: str, last: int) -> Iterator[str]:
    """The ``role:text`` lines that ``edits`` make of some rows after a row of role ``last``."""
    rows = zip(roles, texts)
    for letter in edits:
        role, text = next(rows) if letter != "I" else ("", "")
        if letter == "D":
            continue
        last = NEXT[last, role[:1]] if letter == "K" else TURN[last]
        yield f"{role if letter == 'K' else NAMES[last]}:{text}"


def _blocks(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` and ``block``, with its rows in order and counts of their faults; stored."""
    rows = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *[
        F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    # Equal rows are counted first, and only short keys are compared across a conversation.
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "same", F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256))
    turn = F.coalesce("turn", F.lit(-(1 << 63)))
    firsts = rows.groupBy("conv_id", "same").agg(F.min(turn).alias("first_turn"))
    rows = rows.join(firsts, ["conv_id", "same"]).withColumn("trimmed", F.rtrim("text", F.lit(BLANK)))
    blank = F.col("trimmed") == ""
    truncated = ~F.substring("trimmed", -1, 1).isin(".", "!", "?")
    step = F.lower(F.substring("role", 1, 1))
    known = F.substring("role", 1, 1).isin("s", "u", "a")
    step = F.when(blank | (turn > F.col("first_turn")), "-").when(truncated, F.when(known, F.upper(step)).otherwise("X")).otherwise(
        F.when(known, step).otherwise("x"))
    row = F.struct(turn.alias("turn"), "role", "text", "copies", step.alias("step"))
    blocks = rows.groupBy("conv_id", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))).alias("block")).agg(
        F.sort_array(F.collect_list(row)).alias("rows"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.count_distinct("turn").alias("turns"), F.sum(F.when(blank, F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(blank, 0).otherwise(F.col("copies") - F.when(step == "-", 0).otherwise(1))).alias("duplicate"),
        F.count_if(step.isin("S", "U", "A", "X")).alias("truncated"))
    return stored(blocks.withColumns({
        # Copies of a row follow it and must go.
        "steps": F.expr("array_join(transform(rows, r -> r.step || repeat('-', cast(r.copies - 1 as int))), '')"),
        "initials": F.expr("array_join(transform(rows, r -> repeat(if(substring(r.role, 1, 1) in ('s', 'u', 'a'),"
                           " substring(r.role, 1, 1), 'x'), cast(r.copies as int))), '')")}), "conversation-blocks")


def _solved(blocks: DataFrame) -> DataFrame:
    """The 16 ``costs`` of each block, and the alphabetical ``places`` of their edits."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            costs, places = [], []
            for steps in batch.pop("steps"):
                found = block_edits(steps)
                order = {edits: i for i, edits in enumerate(sorted({edits for _, edits in found}))}
                costs.append([cost for cost, _ in found])
                places.append([order[edits] for _, edits in found])
            yield batch.assign(costs=costs, places=places)

    narrow = blocks.select("conv_id", "block", "steps")
    return narrow.mapInPandas(run, f"{_ddl(narrow, 'conv_id')}, block long, costs array<long>, places array<int>")


def _ddl(df: DataFrame, column: str) -> str:
    return f"{column} {df.schema[column].dataType.simpleString()}"


def _chains(solved: DataFrame) -> DataFrame:
    """``cost`` of each conversation, and the role ``before`` and ``after`` each of its blocks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            costs, roles = zip(*[chained([(b["costs"], b["places"]) for b in blocks]) for blocks in batch["blocks"]]) if len(batch) else ((), ())
            yield pd.DataFrame({"conv_id": batch["conv_id"], "cost": costs, "roles": roles,
                                "numbers": [[b["block"] for b in blocks] for blocks in batch["blocks"]]})

    whole = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "costs", "places"))).alias("blocks"))
    chains = whole.mapInPandas(run, f"{_ddl(solved, 'conv_id')}, cost long, roles array<int>, numbers array<long>")
    return chains.select("conv_id", "cost", "roles", F.posexplode("numbers").alias("i", "block")).select(
        "conv_id", "block", "cost", F.expr("roles[i]").alias("before"), F.expr("roles[i + 1]").alias("after"),
        F.expr("i + 2 = size(roles)").alias("final"))


def _digests(blocks: DataFrame) -> DataFrame:
    """``audit`` and ``repaired_sha256`` of each conversation, whose blocks stream by in order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, audit, digest = None, [], None
        done = []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if digest is None or row.conv_id != conv_id:
                    if digest:
                        done.append((conv_id, "".join(audit), digest.hexdigest()))
                    conv_id, audit, digest, separator = row.conv_id, [], hashlib.sha256(), ""
                edits = block_edits(row.steps)[4 * row.before + row.after][1]
                roles, texts = [], []
                for r in row.rows:
                    roles += [r["role"]] * r["copies"]
                    texts += [r["text"]] * r["copies"]
                lines = list(repaired(roles, texts, edits, row.before))
                if row.final:
                    lines += repaired([], [], ENDING[row.after], row.after)
                    edits += ENDING[row.after]
                audit.append(edits)
                if lines:
                    digest.update((separator + "\n".join(lines)).encode())
                    separator = "\n"
            yield pd.DataFrame(done, columns=["conv_id", "audit", "repaired_sha256"])
            done = []
        if digest:
            yield pd.DataFrame([(conv_id, "".join(audit), digest.hexdigest())], columns=["conv_id", "audit", "repaired_sha256"])

    ordered = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    return ordered.mapInPandas(run, f"{_ddl(blocks, 'conv_id')}, audit string, repaired_sha256 string")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation, and its faults.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Rows are taken by turn (null first), then role and text; a
    null role or text counts as one space. A row is blank, else a duplicate of
    an earlier row, else truncated (without a mark at its end). Keeping a row
    costs nothing, a new role 2, deleting it 3, inserting an empty turn 2; a
    truncated row that stays adds 1. Blank rows and duplicates must go. Returns
    ``conv_id``, ``gaps`` in the turn numbers, ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours whose roles don't follow each
    other), ``cost``, ``audit`` (the edits' initials) and ``repaired_sha256``
    of the repaired ``role:text`` lines. A null conv_id is left out; an empty
    table has no rows.
    """
    blocks = _blocks(rows.where("conv_id is not null"))
    chains = stored(_chains(_solved(blocks)), "conversation-chains")
    edge = F.struct("block", F.substring("initials", 1, 1).alias("head"), F.substring("initials", -1, 1).alias("tail"))
    faults = blocks.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        F.sum(F.expr("length(initials) - 1 - size(regexp_extract_all(initials, 's(?=u)|u(?=a)|a(?=u)', 0))")).alias("inside"),
        F.sort_array(F.collect_list(edge)).alias("edges")).withColumn(
        "illegal", F.col("inside") + F.expr(
            "size(filter(sequence(1, size(edges)), i -> i < size(edges)"
            " and edges[i - 1].tail || edges[i].head not in ('su', 'ua', 'au')))"))
    digests = _digests(blocks.select("conv_id", "block", "steps", "rows").join(chains, ["conv_id", "block"]))
    costs = chains.where("final").select("conv_id", "cost")
    return faults.join(costs, "conv_id").join(digests, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
