"""Repair the turn structure of conversations at the least cost.

A sound conversation is an optional system turn and then pairs of user and assistant turns. Every
row is a symbol: the initial of its role, and whether it must go or is cut short. What a symbol may
do between four states (start, after system, after user, after assistant) is a min-plus matrix of
costs. Equal consecutive symbols form a run, and a run advances the costs by powers of its matrix,
squared and cached. Walking forward again then unrolls the choices, cached by the same powers.

Texts move once: the edits are found on narrow rows and meet the texts in one sorted stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain, groupby, islice
from math import inf
from operator import and_, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.work import Workspace

#: What each edit costs, and keeping a row whose text is cut short.
REROLE, DELETE, INSERT, KEEP_CUT = 1, 2, 5, 5
#: State after a turn of a role, by the state before it.
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: States are start, after system, after user and after assistant; a conversation ends in the first or last.
STATES = range(4)
#: Place of rows without a turn number, before all others.
NO_TURN = -(2**63)
#: White space as the faults see it.
BLANKS = " \t\n\x0b\x0c\r"

Costs = tuple[float, ...]


def _next(state: int) -> int:
    """The state after the only turn, user or assistant, that may be put in."""
    return FOLLOWS["a" if state == 2 else "u"][state]


@lru_cache(64)
def _moves(symbol: str) -> list[list[tuple[int, str, int]]]:
    """For each state what a row may do: cost, edits (I before K, R or D) and the state reached.

    Symbols are role initials, in capitals if the text is cut short; ``x`` is a row that must go."""
    moves = []
    for start in STATES:
        options, state, cost, edits = [], start, 0, ""
        for _ in range(3):  # two insertions reach every state that any number does
            options.append((cost + DELETE, edits + "D", state))
            if symbol != "x":
                whole = cost + KEEP_CUT * symbol.isupper()
                options.append((whole + REROLE, edits + "R", _next(state)))
                if (after := FOLLOWS.get(symbol.lower(), {}).get(state)) is not None:
                    options.append((whole, edits + "K", after))
            state, cost, edits = _next(state), cost + INSERT, edits + "I"
        moves.append(options)
    return moves


@lru_cache(1024)
def _power(symbol: str, doublings: int) -> tuple[Costs, ...]:
    """Least costs from state to state over 2^doublings rows of one symbol."""
    if not doublings:
        return tuple(tuple(min((c for c, _, to in options if to == end), default=inf) for end in STATES) for options in _moves(symbol))
    half = _power(symbol, doublings - 1)
    return tuple(tuple(min(half[a][m] + half[m][b] for m in STATES) for b in STATES) for a in STATES)


def _back(symbol: str, rows: int, ahead: Costs) -> Costs:
    """Least cost from each state to the end, ``rows`` rows of one symbol earlier."""
    for doublings in range(rows.bit_length()):
        if rows >> doublings & 1:
            ahead = tuple(min(step + rest for step, rest in zip(line, ahead)) for line in _power(symbol, doublings))
    return ahead


@lru_cache(4096)
def _choices(symbol: str, rows: int, state: int, ahead: Costs) -> tuple[str, int]:
    """The first of the cheapest edits in ASCII order over a run, and the state they reach.

    ``ahead`` has the costs after the run less their minimum, so that equal situations meet again."""
    if rows == 1:
        _, edits, after = min((cost + ahead[to], edits, to) for cost, edits, to in _moves(symbol)[state])
        return edits, after
    last = 1 << (rows - 1).bit_length() - 1
    edits, middle = _choices(symbol, rows - last, state, _level(_back(symbol, last, ahead)))
    rest, after = _choices(symbol, last, middle, ahead)
    return edits + rest, after


def _level(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of runs (symbol, rows); of several the first in ASCII order.

    Edits are K (keep), R (give the role that fits), D (delete) and I (insert an empty turn)."""
    closing = [(0, "") if s in (0, 3) else (INSERT, "I") if s == 2 else (2 * INSERT, "II") for s in STATES]
    ahead = [tuple(cost for cost, _ in closing)]
    for symbol, rows in reversed(runs):
        ahead.append(_back(symbol, rows, ahead[-1]))
    total, state, edits = ahead.pop()[0], 0, []
    for symbol, rows in runs:
        part, state = _choices(symbol, rows, state, _level(ahead.pop()))
        edits.append(part)
    return int(total), "".join(edits) + closing[state][1]


def _trimmed(text: Column) -> Column:
    return F.rtrim(text, F.lit(BLANKS))


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows with what orders them within a conversation: turn (nulls first), role, digest of the text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN))
    return rows.select("conv_id", place.alias("place"), role.alias("role"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))


KEY = ["conv_id", "place", "role", "digest"]
PLAN = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
#: Conversations that a task returns at a time.
TOGETHER = 1000


def _batched(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, TOGETHER)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


def _by_conversation(batches: Iterator[pa.RecordBatch], summarize, names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    """One result per conversation from its rows (conv_id first), which follow each other."""
    for first in batches:
        rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = ((own, *summarize(group)) for own, group in groupby(rows, key=itemgetter(0)))
        yield from _batched(found, ["conv_id", *names], [first.schema.field(0).type, *types])


def _planned(rows: Iterator[tuple]) -> tuple:
    """Faults, cost and edits of one conversation; equal rows come as one with their number."""
    runs: list[tuple[str, int]] = []
    blanks = duplicates = truncated = illegal = numbered = 0
    before = first = last = None

    def add(symbol: str, count: int) -> None:
        if runs and runs[-1][0] == symbol:
            count += runs.pop()[1]
        runs.append((symbol, count))

    for _, place, role, blank, cut, copies, new in rows:
        initial = role[:1]
        illegal += (before is not None and before + initial not in ("su", "ua", "au")) + copies - 1
        before = initial
        if place != NO_TURN and place != last:
            first, last, numbered = place if first is None else first, place, numbered + 1
        if blank:
            blanks += copies
            add("x", copies)
            continue
        if new:
            truncated += cut
            known = initial if initial in FOLLOWS else "o"
            add(known.upper() if cut else known, 1)
        if copies > new:
            duplicates += copies - new
            add("x", copies - new)
    gaps = last - first + 1 - numbered if numbered else 0
    return gaps, blanks, duplicates, truncated, illegal, *cheapest_edits(runs)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _by_conversation(batches, _planned, [*PLAN, "edits"], [pa.int64()] * len(PLAN) + [pa.string()])


def plan(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation and the cheapest edits that repair it.

    Takes conv_id, turn, role and text; rows of a conversation stand by turn (null first), then role
    and text. Returns per conversation: ``gaps`` (turn numbers missing between the first and last),
    the rows that are ``blank``, ``duplicate`` (role and text occurred before) or else ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end), ``illegal`` neighbours, and ``cost`` and ``edits`` (see
    ``cheapest_edits``). Blank and duplicate rows are always deleted. A null role or text counts as
    empty, a null conv_id is a conversation of its own, other columns are ignored; an empty table
    gives no plans. A task holds one letter per row of a conversation, as its result does."""
    cut = ~F.right(_trimmed(F.col("text")), F.lit(1)).isin(".", "!", "?")
    narrow = _keyed(rows).withColumn("blank", _trimmed(F.col("text")) == "").withColumn("cut", cut)
    # Equal rows fold before the shuffle, however many there are.
    folded = narrow.groupBy(*KEY, "blank", "cut").agg(F.count(F.lit(1)).alias("copies"))
    first = folded.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"), F.lit(1).alias("new"))
    first = first.withColumnsRenamed({c: f"first {c}" for c in KEY})
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"first {c}")) for c in KEY))
    marked = folded.join(first, same, "left").select(*KEY, "blank", "cut", "copies", F.coalesce("new", F.lit(0)).alias("new"))
    given = rows.schema["conv_id"].dataType.simpleString()
    ordered = marked.repartition("conv_id").sortWithinPartitions(*KEY).drop("digest")
    found = ordered.mapInArrow(_plans, f"conv_id {given}, {', '.join(f'{c} long' for c in PLAN)}, edits string")
    return Workspace(rows.sparkSession, "repair").save(found)  # read with the texts and by itself


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the edits, which precede a conversation's texts, keeping no text beyond its batch."""
    conversation, edits, at, step, last, out = None, "", 0, 0, "", []

    def emit(edit: str, role: str | None, text: str | None) -> None:
        nonlocal step, last
        step, last = step + 1, role or last
        out.append({"conv_id": conversation, "step": step, "edit": edit, "role": role, "text": text})

    def fitting() -> str:
        return "assistant" if last[:1] == "u" else "user"

    def insert() -> None:
        nonlocal at
        while edits[at : at + 1] == "I":
            emit("I", fitting(), "")
            at += 1

    for batch in batches:
        for row in batch.to_pylist():
            if row["edits"] is not None:
                conversation, edits, at, step, last = row["conv_id"], row["edits"], 0, 0, ""
                continue
            insert()
            edit, at = edits[at], at + 1
            emit(edit, None if edit == "D" else fitting() if edit == "R" else row["role"], None if edit == "D" else row["text"])
            if not edits[at : at + 3].strip("I"):  # no more than two stand together, so these end it
                insert()
        yield pa.RecordBatch.from_pylist(out, _schema(batch.schema))
        out.clear()


def _schema(given: pa.Schema) -> pa.Schema:
    fields = [("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
    return pa.schema([("conv_id", given.field("conv_id").type), *fields])


def repaired(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, one row per edit: conv_id, step (from 1), edit, role and text.

    Deleted rows have no role and text. ``plans`` come from ``plan`` for the same rows. The rows of a
    conversation lie together and in order within one partition."""
    texts = _keyed(rows).withColumn("edits", F.lit(None).cast("string"))
    first = plans.select("conv_id", *(F.lit(None).cast(texts.schema[c].dataType).alias(c) for c in [*KEY[1:], "text"]), "edits")
    stream = first.unionByName(texts).repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("edits"), *KEY[1:])
    given = rows.schema["conv_id"].dataType.simpleString()
    return stream.select("conv_id", "role", "text", "edits").mapInArrow(_repaired, f"conv_id {given}, step long, edit string, role string, text string")


def _digest(turns: Iterator[tuple]) -> tuple[str]:
    digest, between = hashlib.sha256(), ""
    for _, _, edit, role, text in turns:
        if edit != "D":
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    return (digest.hexdigest(),)


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines. Takes the rows of ``repaired`` as they lie."""
    run = lambda batches: _by_conversation(batches, _digest, ["repaired_sha256"], [pa.string()])
    return turns.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
