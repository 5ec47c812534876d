"""Repair conversations so that user and assistant take turns again, at the least cost.

A conversation must read: one system turn or none, then user and assistant in
turn, ending with the assistant.  Turns can be kept, given another role, deleted
or inserted, each at a price.  The cheapest edits follow from the cost to the end
of the conversation, worked out from its last turn to its first for each of four
states: nothing said yet, or last spoken by system, user or assistant.

A conversation of any length is cut into chunks that are worked out at the same
time.  All but the last start from guessed costs.  Only differences between the
four costs matter, and those soon depend on the turns passed and no longer on the
guess.  So each chunk is then fixed up with the costs its successor really
starts with, rerun only until its old and new costs differ by a constant, and
so on until nothing changes.  The edits are then read off from start to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bagwatch.llm.tables import stored

CHUNK_BITS = 12  # a chunk has at most 4096 turns
BLANKS = " \t\n\x0b\x0c\r"
NEVER = 1 << 20
START, SYSTEM, USER, ASSISTANT = range(4)  # who spoke last
NEXT = [USER, USER, ASSISTANT, USER]  # who speaks next if it is not a system turn
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
DELETE, RENAME, INSERT, CUT_OFF = 2, 1, 5, 5  # costs; keeping is free, but keeping a truncated turn costs CUT_OFF

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs when turns may be inserted first; two are enough to reach any state."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


END: Costs = tuple(_with_inserts([0, NEVER, NEVER, 0]))


def _keeps(state: int, speaker: int) -> bool:
    return speaker == NEXT[state] or (state, speaker) == (START, SYSTEM)


@lru_cache(100_000)
def _before(after: Costs, code: int) -> list[int]:
    """Costs in front of a turn, from those behind it; ``code`` is 4 * speaker + fault."""
    speaker, fault = divmod(code, 4)
    costs = []
    for state in range(4):
        options = [DELETE + after[state]]
        if fault in (SOUND, TRUNCATED):
            extra = CUT_OFF * (fault == TRUNCATED)
            options.append(extra + RENAME + after[NEXT[state]])
            if _keeps(state, speaker):
                options.append(extra + after[speaker])
        costs.append(min(options))
    return _with_inserts(costs)


@lru_cache(100_000)
def step_back(after: Costs, code: int) -> Costs:
    """The same less their smallest, so that costs which differ by a constant are equal."""
    costs = _before(after, code)
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(100_000)
def cheapest_edits(state: int, code: int, after: Costs) -> tuple[str, int, int]:
    """Edits up to and with a turn, the state after it and their cost; of equally cheap ones the first by letter."""
    speaker, fault = divmod(code, 4)
    costs, edits, spent = _before(after, code), "", 0
    while DELETE + after[state] != costs[state]:
        if INSERT + costs[NEXT[state]] == costs[state]:
            edits, state, spent = edits + "I", NEXT[state], spent + INSERT
            continue
        extra = CUT_OFF * (fault == TRUNCATED)
        if _keeps(state, speaker) and extra + after[speaker] == costs[state]:
            return edits + "K", speaker, spent + extra
        return edits + "R", NEXT[state], spent + extra + RENAME
    return edits + "D", state, spent + DELETE


def walk_back(codes: list[int], after: Costs) -> list[Costs]:
    """Costs behind every turn, and last those in front of the first."""
    passed = [after]
    for code in reversed(codes):
        passed.append(step_back(passed[-1], code))
    return passed[-2::-1] + passed[-1:]


def fix_up(codes: list[int], guessed: Costs, known: Costs, front: Costs) -> Costs:
    """Costs in front of a chunk whose ``front`` came from ``guessed``, now that those behind it are ``known``."""
    for code in reversed(codes):
        if guessed == known:
            return front
        guessed, known = step_back(guessed, code), step_back(known, code)
    return known


def trace(codes: list[int], after: Costs, state: int, last: bool) -> tuple[list[str], int, int]:
    """Edits at every turn, the state after the chunk and the cost; the last chunk also gets missing turns at its end."""
    edits, cost = [], 0
    for code, behind in zip(codes, walk_back(codes, after)):
        found, state, spent = cheapest_edits(state, code, behind)
        edits.append(found)
        cost += spent
    while last and state not in (START, ASSISTANT):
        edits[-1] += "I"
        state, cost = NEXT[state], cost + INSERT
    return edits, state, cost


def place_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text)`` with ``place``, a number that rises through each conversation.

    Order is by turn (nulls first), role and text; texts with the same first 64
    characters come in order of a digest.  Null roles and texts count as empty.
    Rows are sorted in ranges, so a conversation can spread over many tasks.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.concat(F.left("text", F.lit(64)), F.md5("text"))
    rows = rows.withColumn("sorted", F.when(F.length("text") <= 64, F.col("text")).otherwise(long)).withColumn("tie", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "role", "sorted", "tie"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.drop("sorted", "tie").withColumn("place", F.monotonically_increasing_id()), "placed-turns")


def find_faults(placed: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``place``, ``speaker`` and ``fault`` of every turn, without its text.

    Faults, of which the first counts: blank (no text), duplicate (role and text
    seen earlier in the conversation) and truncated (the text does not end in
    ``.``, ``!`` or ``?``).
    """
    text = F.rtrim("text", F.lit(BLANKS))
    initial = F.left("role", F.lit(1))
    speaker = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    content = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    rows = placed.select("conv_id", "turn", "place", speaker.alias("speaker"), (text == "").alias("blank"), F.right(text, F.lit(1)).isin(*".!?").alias("ends"), content.alias("content"))
    first = rows.where("not blank").groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(~F.col("ends"), TRUNCATED).otherwise(SOUND)
    return rows.join(first, "place", "left").select("conv_id", "turn", "place", "speaker", fault.alias("fault"))


def _mapped(rows: DataFrame, added: str, work: Callable[[dict], tuple]) -> DataFrame:
    """``rows`` with columns ``added``, which ``work`` gives for each row; those it replaces go."""
    fields = StructType.fromDDL(added)
    kinds = to_arrow_schema(fields)
    kept = [c for c in rows.columns if c not in fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [work(row) for row in batch.to_pylist()]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds.types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *fields.names])

    return rows.mapInArrow(run, StructType([*rows.select(*kept).schema.fields, *fields.fields]))


def _chunks(faults: DataFrame) -> DataFrame:
    """Chunks of every conversation with the codes of their turns in order.

    ``following`` is the code of the turn after the chunk, -1 at the end.
    """
    turn = F.struct("place", (F.col("speaker") * 4 + F.col("fault")).alias("code"))
    listed = faults.groupBy("conv_id", F.shiftright("place", CHUNK_BITS).alias("chunk")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chunks = listed.select("conv_id", "chunk", F.col("turns.place").alias("places"), F.col("turns.code").alias("codes"))
    conversation = Window.partitionBy("conv_id")
    following = F.lead(F.element_at("codes", 1)).over(conversation.orderBy("chunk"))
    return stored(chunks.select("*", F.coalesce(following, F.lit(-1)).alias("following"), F.count("*").over(conversation).alias("n_chunks")), "chunks")


def _settle(chunks: DataFrame) -> DataFrame:
    """``chunks`` of conversations that have several, with the costs ``behind`` them and the ``state`` they begin in."""

    def first_pass(row: dict) -> tuple:
        behind = END if row["following"] < 0 else (0, 0, 0, 0)
        return behind, walk_back(row["codes"], behind)[-1]

    def fix_up_pass(row: dict) -> tuple:
        return row["wanted"], fix_up(row["codes"], tuple(row["behind"]), tuple(row["wanted"]), row["front"])

    costs = "behind array<int>, front array<int>"
    passed = stored(_mapped(chunks, costs, first_pass), "first-pass")
    successor = F.lead("front").over(Window.partitionBy("conv_id").orderBy("chunk"))
    while True:
        moved = passed.withColumn("wanted", F.coalesce(successor, "behind"))
        if moved.where("wanted <> behind").isEmpty():
            break
        passed = stored(_mapped(moved, costs, fix_up_pass).drop("wanted"), "fix-up-pass")

    def ways(row: dict) -> tuple:
        return ([trace(row["codes"], tuple(row["behind"]), state, row["following"] < 0)[1] for state in range(4)],)

    def enter(rows: pa.Table) -> pa.Table:
        rows, states, state = rows.sort_by("chunk"), [], START
        for way in rows["ways"].to_pylist():
            states.append(state)
            state = way[state]
        return rows.select(["conv_id", "chunk"]).append_column("state", pa.array(states, pa.int32()))

    # One small row per chunk, so that even a conversation of a billion turns is a small group.
    exits = _mapped(passed.select("conv_id", "chunk", "codes", "behind", "following"), "ways array<int>", ways).select("conv_id", "chunk", "ways")
    states = exits.groupBy("conv_id").applyInArrow(enter, "conv_id long, chunk long, state int")
    same = F.col("c.conv_id").eqNullSafe(F.col("s.conv_id")) & (F.col("c.chunk") == F.col("s.chunk"))
    return passed.alias("c").join(states.alias("s"), same).select("c.*", "s.state")


def repair_turns(placed: DataFrame, faults: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits, for the results of ``place_turns`` and ``find_faults``.

    The first table has a row per edit: ``conv_id``, ``place`` and ``nth`` (its
    order), ``edit`` (K keep, R other role, D delete, I insert), and the ``role``
    and ``text`` that result, null where deleted.  The second has per chunk of a
    conversation ``audit`` (its edits in order), ``cost``, and ``illegal``, how
    many neighbouring turns did not follow on one another.
    """
    chunks = _chunks(faults)
    whole = chunks.where("n_chunks = 1").select("*", F.array(*map(F.lit, END)).alias("behind"), F.lit(START).alias("state"))
    parts = chunks.where("n_chunks > 1")
    if not parts.isEmpty():
        whole = whole.unionByName(_settle(parts).select(*whole.columns))

    def edits(row: dict) -> tuple:
        state, codes, following = row["state"], row["codes"], row["following"]
        found, _, cost = trace(codes, tuple(row["behind"]), state, following < 0)
        steps = []
        for place, code, letters in zip(row["places"], codes, found):
            for nth, letter in enumerate(letters):
                state = state if letter == "D" else code // 4 if letter == "K" else NEXT[state]
                steps.append({"place": place, "nth": nth, "edit": letter, "new_role": ROLES[state] if letter in "IR" else None})
        said = [code // 4 for code in [*codes, following] if code >= 0]
        return steps, "".join(found), cost, sum(a == START or NEXT[a] != b for a, b in zip(said, said[1:]))

    added = "steps array<struct<place:bigint,nth:int,edit:string,new_role:string>>, audit string, cost long, illegal long"
    traced = stored(_mapped(whole, added, edits).select("conv_id", "chunk", "steps", "audit", "cost", "illegal"), "repairs")
    steps = traced.select(F.explode("steps").alias("step")).select("step.*")
    kept = F.when(F.col("edit").isin("K", "R"), F.col("text")).when(F.col("edit") == "I", "")
    role = F.coalesce("new_role", F.when(F.col("edit") == "K", F.col("role")))
    log = placed.join(steps, "place").select("conv_id", "place", "nth", "edit", role.alias("role"), kept.alias("text"))
    return log, traced.select("conv_id", "chunk", "audit", "cost", "illegal")


def digest_lines(rows: DataFrame, line: Column, *order: str) -> DataFrame:
    """``conv_id`` and ``sha256`` of the lines of each conversation, joined by line feeds.

    Lines stream through in order and none is held; such a digest can only be
    taken from start to end, so one task reads each conversation.
    """
    lines = rows.select("conv_id", *order, line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", *order).select("conv_id", "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, digest = None, None
        done = lambda: pa.RecordBatch.from_pydict({"conv_id": pa.array([open_id], pa.int64()), "sha256": [digest.hexdigest()]})
        for batch in batches:
            for conv_id, found in groupby(zip(batch.column(0).to_pylist(), batch.column(1)), key=lambda pair: pair[0]):
                if digest is None or conv_id != open_id:
                    if digest is not None:
                        yield done()
                    open_id, digest = conv_id, hashlib.sha256()
                else:
                    digest.update(b"\n")
                for nth, (_, value) in enumerate(found):
                    digest.update(b"\n" * (nth > 0) + value.as_py().encode())
        if digest is not None:
            yield done()

    return lines.mapInArrow(run, "conv_id long, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns(conv_id, turn, role, text)``, and what repairing it takes.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), ``blank``, ``duplicate``, ``truncated`` (turns with each fault),
    ``illegal`` (neighbours that may not follow one another), ``cost``, ``audit``
    (the edits in order, by letter) and ``repaired_sha256`` (of the repaired
    ``role:text`` lines).  Null ids are a conversation of their own; an empty
    table gives no rows.
    """
    placed = place_turns(turns)
    faults = stored(find_faults(placed), "faults")
    log, chunks = repair_turns(placed, faults)
    kinds = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    missing = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    counts = (
        faults.groupBy("conv_id", "turn")
        .agg(*(F.count_if(F.col("fault") == kind).alias(name) for name, kind in kinds.items()))
        .groupBy("conv_id")
        .agg(F.coalesce(missing, F.lit(0)).alias("gaps"), *(F.sum(name).alias(name) for name in kinds))
    )
    ordered = F.sort_array(F.collect_list(F.struct("chunk", "audit")))
    edits = chunks.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(ordered["audit"], "").alias("audit"))
    digests = digest_lines(log.where("edit <> 'D'"), F.concat("role", F.lit(":"), "text"), "place", "nth")
    same = lambda side: F.col("c.conv_id").eqNullSafe(F.col(f"{side}.conv_id"))
    return (
        counts.alias("c")
        .join(edits.alias("e"), same("e"))
        .join(digests.alias("d"), same("d"), "left")
        .select("c.*", "illegal", "cost", "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    )
