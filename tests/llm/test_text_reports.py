"""Source mixing, licences, personal data and token pieces against plain Python."""

import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from bagwatch.llm.licenses import license_report
from bagwatch.llm.mixing import mix_sources
from bagwatch.llm.private_data import KINDS, private_spans
from bagwatch.llm.tables import numbered
from bagwatch.llm.token_packing import pack_documents

SCHEMA = "doc_id long, text string, source string, row string"
# Made-up texts with made-up addresses, numbers and licence lines.
PARTS = [
    "Kim.Lee+x@mail.example.org", "a@b", "a@b.c.", "1.2.3.4", "1.2.3.400", "12.1.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112",
    "+1 (555) 010-9999", "+12", "CC BY", "cc-by 4.0", "General\tPublic\nLicense", "all rights reserved", "All  rights, reserved.", "ünder é",
    "<|endoftext|>", "don't", "x", "", " \n ", "日本 語", "MIT License",
]


def texts(n=120):
    random = np.random.default_rng(11)
    made = [" ".join(random.choice(PARTS, random.integers(0, 12))) for _ in range(n)]
    return [None, "", *made, made[0]]


def table(spark, rows):
    return spark.createDataFrame([(i, t, [None, "a", "b", "c", "d"][i * i % 5], "x") for i, t in enumerate(rows)], SCHEMA)


def test_mix_meets_its_targets(spark):
    given = [" ".join(["w"] * (i % 40)) for i in range(3000)] + [None]
    rows = mix_sources(table(spark, given)).collect()
    sizes = Counter()
    for r in rows:
        assert r.size == len((given[r.doc_id] or "").split()) and r.taken == r.copies * r.size and r.copies in (0, 1, 2)
        sizes[r.source] += r.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = dict(zip(order, [3, 1, 2] * 2))
    left, budget, targets = set(order), 1.5 * sum(sizes.values()), {}
    while left:
        level = (budget - sum(targets.values())) / sum(weights[s] for s in left)
        full = {s for s in left if level * weights[s] >= 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] if s in full else level * weights[s] for s in full or left}
        left -= full or left
    taken = Counter()
    for r in rows:
        assert math.isclose(r.target, targets[r.source]) and r.source_size == sizes[r.source]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 80 for s in order)


def test_base_licences(spark):
    given = texts()
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for r in license_report(table(spark, given)).collect():
        text = (given[r.doc_id] or "").translate({i: i + 32 for i in range(65, 91)})
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and {*r.base_labels.split(",")} - {""} <= {*r.labels.split(",")}
        assert 0 <= r.score <= 1


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_private_spans(spark):
    given = texts()
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    spans, _ = private_spans(numbered(table(spark, given)).select("row", "given.doc_id", "given.text"))
    found = {(r.doc_id, r.kind, r.start, r.end) for r in spans.collect() if r.kind in KINDS}
    expected = {
        (i, kind, m.start(), m.end()) for i, text in enumerate(given) for kind, (rule, valid) in rules.items() for m in re.finditer(rule, text or "") if valid(m[0])
    }
    assert found == expected and {kind for _, kind, _, _ in expected} == {*rules}


def test_pieces_are_those_of_the_tokenizer(spark):
    given = [*texts(), "word " * 9000]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(table(spark, given)).collect()
    expected = {}
    for i, text in enumerate(given):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 4096):
            part = ids[at : at + 4096]
            expected[i, at // 4096] = (at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) <= sum(ends.values()) / 4096 + 1


def test_long_runs_of_blanks_take_linear_time(spark):
    rows = table(spark, ["a b" + " " * 1_000_000, "a b" + "-" * 1_000_000])
    warm = rows.limit(0)
    for report, count in (mix_sources, "size"), (license_report, "n_words"):
        report(warm).collect()
        started = time.monotonic()
        assert {r[count] for r in report(rows).collect()} == {2}
        assert time.monotonic() - started < 20
