"""Write conversations as training text that reads back exactly.

A template gives each role an opening and a closing mark. Texts can hold such marks themselves, so
every turn is written, read again by the grammar of the template and compared with what it was
made from; if that differs, the marks inside it are escaped by a backslash after their first
character. Whatever reads a conversation back splits it at the marks, so it takes one pass.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Opening and closing mark by role; any other role goes under None, named in its first line.
TEMPLATE = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
    None: ("[TURN]", "[/TURN]"),
}

_MARKS = [mark for pair in TEMPLATE.values() for mark in pair]
#: What follows each first character of a mark, as patterns.
_RESTS = {head: "|".join(re.escape(m[1:]) for m in _MARKS if m[0] == head) for head in sorted({m[0] for m in _MARKS})}
_MARK = "|".join(f"{re.escape(head)}(?:{rest})" for head, rest in _RESTS.items())


def _inside(pattern: str) -> str:
    """A place after a mark's first character, where ``pattern`` and any backslashes may stand."""
    return "|".join(rf"(?<={re.escape(head)}){pattern}(?=\\*(?:{rest}))" for head, rest in _RESTS.items())


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def escape(text: Column | str) -> Column:
    """Text whose marks are out of force: ``[INST]`` becomes ``[\\INST]``, ``[\\INST]`` gets one more."""
    return F.regexp_replace(text, _inside(""), r"\\")


def unescape(text: Column | str) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _inside(r"\\"), "")


def _marks(role: Column) -> tuple[Column, Column]:
    """Opening and closing mark of a role."""
    pick = lambda at: reduce(lambda rest, r: F.when(role == r, TEMPLATE[r][at]).otherwise(rest), filter(None, TEMPLATE), F.lit(TEMPLATE[None][at]))
    return pick(0), pick(1)


def read_turns(written: Column | str) -> Column:
    """The turns (role, text) in a written conversation; null if it doesn't follow the grammar."""
    closes = lambda p: reduce(lambda ok, pair: ok | ((p["before"] == pair[0]) & (p["after"] == pair[1])), TEMPLATE.values(), F.lit(False))

    def turn(p: Column) -> Column:
        name = F.substring_index(p["part"], "\n", 1)
        role = reduce(lambda rest, r: F.when(p["before"] == TEMPLATE[r][0], r).otherwise(rest), filter(None, TEMPLATE), F.url_decode(name))
        text = F.when(p["before"] == TEMPLATE[None][0], F.substring(p["part"], F.length(name) + 2, F.length(p["part"]))).otherwise(p["part"])
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    def turns(cut: Column) -> Column:
        """Parts between marks are turns and outsides by turns; nothing may stand outside."""
        sound = (F.size(cut) % 2 == 1) & F.forall(cut, lambda p: F.when(p["i"] % 2 == 0, p["part"] == "").otherwise(closes(p)))
        return F.when(sound, F.transform(F.filter(cut, lambda p: p["i"] % 2 == 1), turn))

    def parts(marks: Column) -> Column:
        cut = F.split(written, _MARK, -1)
        return F.transform(cut, lambda part, i: F.struct(i.alias("i"), part.alias("part"), F.get(marks, i - 1).alias("before"), F.get(marks, i).alias("after")))

    return _once(_once(F.regexp_extract_all(written, F.lit(f"({_MARK})"), F.lit(1)), parts), turns)


def write_turn(role: Column, text: Column) -> Column:
    """One turn between its marks, escaped if it doesn't read back as it is."""
    opening, closing = _marks(role)
    name = F.when(opening == TEMPLATE[None][0], F.concat(F.url_encode(role), F.lit("\n"))).otherwise("")
    tries = [F.concat(opening, name, body, closing) for body in (text, escape(text))]
    return F.coalesce(*(F.when(read_turns(t) == F.array(F.struct(role.alias("role"), text.alias("text"))), t) for t in tries), F.raise_error(F.lit("a turn doesn't read back")))


def write_conversations(rows: DataFrame) -> DataFrame:
    """Each conversation as one text, and where a model is to learn from it: conv_id, written, learned.

    Takes conv_id, turn, role and text; turns stand by number (null first), then role and text, and
    repeated rows are turns each. ``learned`` lists the assistant's texts as (start, length) in code
    points, marks left out. ``read_turns`` gives the turns back. A null role or text counts as empty, a
    null conv_id is a conversation of its own, other columns are ignored; an empty table gives none."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = rows.select("conv_id", "turn", role.alias("role"), write_turn(role, text).alias("written"))
    # Rows shuffle once, already written; places and texts are then put together where they lie.
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "written")
    length = F.length("written")
    placed = turns.withColumn("end", F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    opening, closing = TEMPLATE["assistant"]
    span = F.struct((F.col("end") - length + len(opening)).alias("start"), (length - len(opening + closing)).cast("long").alias("length"))
    whole = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("end", "written"))).alias("turns"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "assistant", span))).alias("learned"),
    )
    return whole.select("conv_id", F.array_join("turns.written", "").alias("written"), "learned")


def learned_texts(written: Column | str, learned: Column | str) -> Column:
    """The texts under the loss mask of a written conversation, unescaped."""
    whole = F.col(written) if isinstance(written, str) else written
    return F.transform(learned, lambda s: unescape(F.substring(whole, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
