"""Property tests: history views against direct implementations of their definitions."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bagwatch.operators import history, reports
from tests.builders import ledger, t

ROW = st.tuples(
    st.sampled_from(["b1", "b2"]),
    st.sampled_from(["x", "y"]),
    st.sampled_from(["f", "g", "h", None]),
    st.sampled_from(["A", "B", "C", None]),
    st.integers(min_value=1, max_value=4),
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def named(rows):
    return [(b, bag, None if f is None else f"{bag}/data/{f}", m, r) for b, bag, f, m, r in rows]


def brute_runs(rows):
    dates = {}
    for b, bag, _, _, r in rows:
        dates.setdefault((b, bag), set()).add(r)
    return {k: sorted(v) for k, v in dates.items()}


def brute_operations(rows):
    runs = brute_runs(rows)
    out = set()
    for (b, bag), order in runs.items():
        files = {f for bb, g, f, _, _ in rows if (bb, g) == (b, bag) and f is not None}
        for v, run in enumerate(order, start=1):
            for f in files:
                cur = {m for bb, g, ff, m, r in rows if (bb, g, ff, r) == (b, bag, f, run)} or {None}
                prev = {None}
                if v > 1:
                    prev = {m for bb, g, ff, m, r in rows if (bb, g, ff, r) == (b, bag, f, order[v - 2])} or {None}
                for old in prev:
                    for new in cur:
                        if old is None and new is None:
                            continue
                        op = ("" if old == new else "FILE_CREATED" if old is None
                              else "FILE_DELETED" if new is None else "NEW_VERSION_UPLOADED")
                        out.add((b, bag, f, t(run).replace(tzinfo=None), old, new, op))
    return out


def brute_current(rows):
    out = set()
    for (b, bag), order in brute_runs(rows).items():
        last = order[-1]
        out |= {(b, bag, f, m) for bb, g, f, m, r in rows if (bb, g, r) == (b, bag, last) and f and m}
    return out


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=14))
def test_file_operations_match_definition(spark, rows):
    rows = named(rows)
    got = [tuple(r) for r in history.file_operations(ledger(spark, rows)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_operations(rows)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=14))
def test_current_manifest_and_copies(spark, rows):
    rows = named(rows)
    records = ledger(spark, rows)
    got = {(r.bucket, r.bag, r.file_name, r.file_md5sum) for r in history.current_manifest(records).collect()}
    assert got == brute_current(rows)
    doubled = ledger(spark, rows + rows)
    assert Counter(map(tuple, history.file_operations(doubled).collect())) == Counter(
        map(tuple, history.file_operations(records).collect())
    )
    assert Counter(map(tuple, reports.ledger_dedup(doubled).collect())) == Counter(
        map(tuple, reports.ledger_dedup(records).collect())
    )


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=14))
def test_match_modes_agree_on_unique_names(spark, rows):
    # Names embed bucket and bag, so every name lives in one bag.
    rows = [(b, bag, None if f is None else f"{b}/{bag}/data/{f}", m, r) for b, bag, f, m, r in rows]
    records = ledger(spark, rows)
    assert set(map(tuple, history.file_operations(records).collect())) == set(
        map(tuple, history.file_operations_by_name(records).collect())
    )
    assert set(map(tuple, history.current_manifest(records).collect())) == set(
        map(tuple, history.current_manifest_by_name(records).collect())
    )


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=14))
def test_replaying_operations_gives_current_manifest(spark, rows):
    rows = [(b, bag, f, m, r) for b, bag, f, m, r in named(rows)]
    records = ledger(spark, rows)
    held = {}
    for r in sorted(history.file_operations(records).collect(), key=lambda r: r.fixity_date):
        key = (r.bucket, r.bag, r.file_name)
        held.setdefault(key, {})
        held[key].setdefault(r.fixity_date, set()).add(r.new_md5sum)
    last = {(b, bag): max(o) for (b, bag), o in brute_runs(rows).items()}
    replayed = set()
    for (b, bag, f), by_run in held.items():
        latest = t(last[(b, bag)]).replace(tzinfo=None)
        replayed |= {(b, bag, f, m) for m in by_run.get(latest, set()) if m is not None}
    assert replayed == brute_current(rows)
