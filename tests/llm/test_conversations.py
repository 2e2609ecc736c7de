"""Conversation repair, against a search through all edits of whole conversations."""

import hashlib
import random
from itertools import groupby

import pytest

from crateledger.llm import conversations
from crateledger.llm.conversations import repair_conversations

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def by_search(rows):
    """``rows`` of one conversation in order: the result row, without its id."""
    turns = {t for t, _, _ in rows if t is not None}
    seen, steps, counts = set(), [], [0, 0, 0]
    for _, role, text in rows:
        kind = 0 if not text.strip(" \t\n\v\f\r") else 1 if (role, text) in seen else 2 if text.strip(" \t\n\v\f\r")[-1] not in ".!?" else 3
        seen.add((role, text))
        steps.append((role, text, kind))
        if kind < 3:
            counts[kind] += 1
    # The least (cost, edits, lines) for each last role.
    best = {"": (0, "", ())}

    def inserts(best):
        best = dict(best)
        for _ in range(3):
            for last, (cost, edits, lines) in list(best.items()):
                role = AFTER[last][-1]
                found = (cost + 2, edits + "I", (*lines, NAMES[role] + ":"))
                best[role] = min(best.get(role, found), found)
        return best

    for role, text, kind in steps:
        found = {}
        for last, (cost, edits, lines) in inserts(best).items():
            options = [(last, (cost + 3, edits + "D", lines))]
            if kind > 1:
                late = kind == 2
                new = AFTER[last][-1]
                options.append((new, (cost + 2 + late, edits + "R", (*lines, f"{NAMES[new]}:{text}"))))
                if role and role[0] in AFTER[last]:
                    options.append((role[0], (cost + late, edits + "K", (*lines, f"{role}:{text}"))))
            for new, option in options:
                found[new] = min(found.get(new, option), option)
        best = found
    cost, edits, lines = min(v for k, v in inserts(best).items() if k in ("", "a"))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block", [512, 3])
def test_repairs_equal_a_search(spark, monkeypatch, block):
    """Chat turns made up for the test, most of them faulty."""
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Well", "", " \n", None, "Why?\t", "a\nb: c.", "Ok. So"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "User", ""]
    rows = [(c, rng.choice([None, *range(12)]) if c % 3 == 0 else t, rng.choice(roles), rng.choice(texts) if t % 2 else f"{t}.")
            for c in range(150) for t in range(rng.choice([1, 2, 5, 9]))]
    rows += [(500, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(40)] + [(501, 7, "user", "Same.")] * 30
    rows += rows[:20] + [(None, 1, "user", "Lost.")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(table).collect()}
    order = lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], r[3])
    known = sorted(((c, t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x in rows if c is not None), key=order)
    want = {c: by_search([r[1:] for r in g]) for c, g in groupby(known, key=lambda r: r[0])}
    assert got == want
    assert repair_conversations(table.limit(0)).count() == 0
