"""Repairing and writing conversations. All chat turns here are made up for the tests."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from jobpulse.llm import chat, repair

ROWS = "conv_id long, turn int, role string, text string"


def plain_repair(symbols):
    """The cheapest edits, row by row, keeping the best way to each state as (cost, edits)."""
    after = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
    best = {0: (0, "")}

    def insert(ways):
        for _ in range(4):
            for state, (cost, edits) in list(ways.items()):
                for role in "ua":
                    if state in after[role]:
                        to = after[role][state]
                        ways[to] = min(ways.get(to, (cost + 5, edits + "I")), (cost + 5, edits + "I"))
        return ways

    for symbol in symbols:
        ways = {}
        for state, (cost, edits) in insert(dict(best)).items():
            options = [(cost + 2, edits + "D", state)]
            if symbol != "x":
                kept = cost + 5 * symbol.isupper()
                options += [(kept + 1, edits + "R", after[r][state]) for r in "ua" if state in after[r]]
                own = after.get(symbol.lower(), {})
                options += [(kept, edits + "K", own[state])] if state in own else []
            for total, made, to in options:
                ways[to] = min(ways.get(to, (total, made)), (total, made))
        best = ways
    return min(way for state, way in insert(dict(best)).items() if state in (0, 3))


@pytest.mark.parametrize("seed", range(8))
def test_cheapest_edits_equal_a_plain_version(seed):
    draw = random.Random(seed)
    for _ in range(60):
        symbols = "".join(draw.choice("suaoSUAOx") * draw.choice([1, 1, 2, 3, 9]) for _ in range(draw.randint(0, 9)))
        runs = [(s, len(list(rows))) for s, rows in groupby(symbols)]
        assert repair.cheapest_edits(runs) == plain_repair(symbols)


def test_a_long_run_of_one_role():
    cost, edits = repair.cheapest_edits([("u", 100_000), ("a", 1)])
    assert len(edits) == 100_001 and cost == 50_001 and repair.cheapest_edits([]) == (0, "")


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),  # sound
        (2, 0, "user", "A?"), (2, 0, "user", "A?"), (2, 3, "user", "B. "), (2, 4, "assistant", " \n"),  # repeated, wrong role, blank
        (3, None, "assistant", "No question."), (3, 5, None, None),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Nobody"),  # cut short
    ]
    table = spark.createDataFrame([(*r, 1) for r in rows], ROWS + ", cost int").repartition(3)
    plans = repair.plan(table)
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 2, 5, "KDRD"), 3: (0, 1, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 1, 0, 4, "DD"),
    }
    turns = repair.repaired(table, plans)
    kept = [(r["conv_id"], r["step"], r["role"], r["text"]) for r in turns.where("edit != 'D'").orderBy("conv_id", "step").collect()]
    assert kept == [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hi."), (2, 1, "user", "A?"), (2, 3, "assistant", "B. ")]
    assert repair.digests(turns).count() == 4
    assert repair.plan(table.limit(0)).count() == 0 and repair.repaired(table.limit(0), plans.limit(0)).count() == 0


def test_written_conversations_read_back(spark):
    pieces = ["[INST]", "[\\INST]", "</s>", "<\\\\s>", "<", "s>", "[", "\\", "\n", "[TURN]tool\n", "é", " ", "😀", "[/SYSTEM_PROMPT]"]
    draw = random.Random(1)
    rows = [
        (draw.randint(0, 20), i, draw.choice(["user", "assistant", "system", "tool\n[INST]", "", None]), "".join(draw.choices(pieces, k=draw.randint(0, 6))))
        for i in range(400)
    ] + [(99, None, "assistant", None), (99, 1, "user", "<s>" * 20_000), (99, 1, "user", "same"), (99, 1, "user", "same"), (None, 0, "user", "?")]
    table = spark.createDataFrame([(*r, 1) for r in rows], ROWS + ", written int").repartition(4)
    written = chat.write_conversations(table)
    got = written.select("conv_id", chat.read_turns("written").alias("turns"), chat.learned_texts("written", "learned").alias("learned"), "written")
    for r in got.collect():
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == r["conv_id"])
        turns = [(t["role"], t["text"]) for t in r["turns"]]
        assert turns == [(role, text) for _, role, text in own] or sorted(turns) == sorted((role, text) for _, role, text in own)
        assert r["learned"] == [text for role, text in turns if role == "assistant"]
    assert written.count() == len({r[0] for r in rows}) and chat.write_conversations(table.limit(0)).count() == 0


def test_only_conflicting_turns_are_escaped(spark):
    table = spark.createDataFrame([("user", "[INST] x"), ("user", "a < b [i]")], "role string, text string")
    got = [r[0] for r in table.select(chat.write_turn(F.col("role"), F.col("text"))).collect()]
    assert got == ["[INST][\\INST] x[/INST]", "[INST]a < b [i][/INST]"]


@pytest.mark.parametrize("text", ["loose", "[INST]no end", "[INST]x</s>", "[INST]a[/INST] [INST]b[/INST]"])
def test_text_outside_the_grammar_has_no_turns(spark, text):
    assert spark.range(1).select(chat.read_turns(F.lit(text))).first()[0] is None
