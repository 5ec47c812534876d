"""The shingle join against comparing every pair, on invented texts."""

import random
import re

import pytest

from bagwatch.llm.shingle_join import near_duplicates


def brute_force(rows, words, percent):
    sets = {}
    for doc, text in rows:
        if doc is None:
            continue
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lower)
        found = {tuple(tokens[i : i + words]) for i in range(len(tokens) - words + 1)} or ({tuple(tokens)} if tokens else set())
        sets.setdefault(doc, set()).update(found)
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {d: (len(sets[d]), find(d)) for d in sets}


def invented_texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["été", "Äpfel", "THE"]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    rows = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 20, 60, 200]))]
        for _ in range(rng.choice([1, 1, 2, 8, 20])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            if rng.random() < 0.2:
                text += passage
            rows.append((len(rows) * 3, rng.choice([" ", "\n", "  "]).join(text)))
    odd = [None, "", " \t\n", "one", "ONE", "one two", "one  two", "x" * 3000, " ", "a b c d e f"]
    rows += [(10_000 + i, text) for i, text in enumerate(odd)]
    return rows + [rows[0], (None, "no id"), (-5, rows[1][1])]


@pytest.mark.parametrize("words,percent,seed", [(3, 90, 1), (5, 80, 2), (1, 50, 3)])
def test_equals_comparing_every_pair(spark, words, percent, seed):
    rows = invented_texts(seed)
    df = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, words, percent).collect()}
    assert got == brute_force(rows, words, percent)


def test_blocks_of_a_large_group(spark, monkeypatch):
    monkeypatch.setattr("bagwatch.llm.shingle_join.BLOCK_DOCUMENTS", 7)
    rng = random.Random(4)
    base = [f"b{i}" for i in range(80)]
    rows = []
    for i in range(60):
        text = list(base)
        for _ in range(rng.choice([1, 2, 3])):
            text[rng.randrange(80)] = f"n{rng.randrange(30)}"
        rows.append((i, " ".join(text)))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()}
    assert got == brute_force(rows, 3, 90)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
