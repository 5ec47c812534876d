"""Repairs against trying all edits, in one chunk and in many."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from bagwatch.llm import turn_repair as module
from bagwatch.llm.turn_repair import END, START, fix_up, repair_report, trace, walk_back

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
BLANKS = " \t\n\x0b\x0c\r"
INITIAL = {1: "s", 2: "u", 3: "a", 0: "x"}


def every_repair(codes):
    """Cost and edits of the best repair among all, with at most two inserted turns in a row."""
    gaps = [("", ""), ("I", "u"), ("I", "a"), ("II", "ua"), ("II", "au")]
    options = []
    for code in codes:
        speaker, fault = divmod(code, 4)
        late = 5 * (fault == 1)
        kept = [(late, "K", INITIAL[speaker]), (late + 1, "R", "u"), (late + 1, "R", "a")] if fault < 2 else []
        options += [[(5 * len(edit), edit, said) for edit, said in gaps], [(2, "D", ""), *kept]]
    options.append([(5 * len(edit), edit, said) for edit, said in gaps])
    found = []
    for choice in product(*options):
        if re.fullmatch("(s?(ua)+)?", "".join(said for _, _, said in choice)):
            found.append((sum(cost for cost, _, _ in choice), "".join(edit for _, edit, _ in choice)))
    return min(found)


def repair(codes, chunk):
    """The same in chunks, from guessed costs, as the Spark job does it."""
    chunks = [codes[i : i + chunk] for i in range(0, len(codes), chunk)]
    behind = [(0, 0, 0, 0)] * (len(chunks) - 1) + [END]
    front = [walk_back(c, b)[-1] for c, b in zip(chunks, behind)]
    while (wanted := [*front[1:], END]) != behind:
        front = [fix_up(c, b, w, f) for c, b, w, f in zip(chunks, behind, wanted, front)]
        behind = wanted
    edits, state, total = "", START, 0
    for i, (codes, costs) in enumerate(zip(chunks, behind)):
        found, state, cost = trace(codes, costs, state, i == len(chunks) - 1)
        edits, total = edits + "".join(found), total + cost
    return total, edits


def test_cheapest_of_all_repairs():
    cases = [[code] for code in range(16)] + [[a, b] for a in range(14) for b in range(14)]
    random = np.random.default_rng(2)
    cases += [random.integers(0, 14, 3).tolist() for _ in range(60)]
    for codes in cases:
        assert repair(codes, 100) == every_repair(codes), codes


@pytest.mark.parametrize("chunk", [1, 2, 7])
def test_chunks_change_nothing(chunk):
    random = np.random.default_rng(3)
    for n in (1, 5, 40, 200):
        codes = random.choice([4, 8, 12, 9, 13, 10, 0], n).tolist()
        assert repair(codes, chunk) == repair(codes, 1000)


def expected(turns):
    """The report of one conversation, turn by turn."""
    turns = sorted(((t is not None, t or 0, r or "", x or ""), t) for t, r, x in turns)
    numbers = {t for _, t in turns if t is not None}
    seen, faults, codes = set(), [], []
    for (_, _, role, text), _ in turns:
        held = text.rstrip(BLANKS)
        faults.append(2 if not held else 3 if (role, text) in seen else int(held[-1] not in ".!?"))
        seen.add((role, text))
        codes.append(4 * {"s": 1, "u": 2, "a": 3}.get(role[:1], 0) + faults[-1])
    initials = [role[:1] for (_, _, role, _), _ in turns]
    cost, audit = repair(codes, 10**6)
    lines, rows, user = [], iter(turns), True
    for edit in audit:
        if edit == "I":
            role, text = ("user" if user else "assistant"), ""
        else:
            (_, _, role, text), _ = next(rows)
        if edit == "D":
            continue
        role = ("user" if user else "assistant") if edit == "R" else role
        user = role[0] != "u"
        lines.append(f"{role}:{text}")
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        faults.count(2), faults.count(3), faults.count(1),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("bits", [1, 12])
def test_tables(spark, monkeypatch, bits):
    monkeypatch.setattr(module, "CHUNK_BITS", bits)
    random = np.random.default_rng(5)
    # Made-up conversations with missing, repeated and null turns, roles and texts.
    texts = ["Yes.", "No!", "", " \n", "cut off", "Why? ", None, "é" * 70 + ".", "é" * 71 + "."]
    rows = []
    for conv_id in [None, *range(40)]:
        for _ in range(int(random.integers(1, 30))):
            turn = int(random.integers(0, 12))
            role = random.choice(["user", "assistant", "user", "assistant", "system", "tool", "x"])
            rows.append((conv_id, turn or None, None if role == "x" else str(role), texts[random.integers(0, 7)], "x"))
    rows += [(77, 1, "user", texts[7], "x"), (77, 2, "assistant", texts[8], "x"), (78, 1, "user", "a b" * 50_000, "x")]
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv_id, result in found.items():
        assert result == expected([r[1:4] for r in rows if r[0] == conv_id]), conv_id


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
