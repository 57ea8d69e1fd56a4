"""Personal data in texts: exact patterns, and a sequence model for what has no fixed form.

E-mail addresses, IP addresses, card numbers and international phone numbers follow exact
rules. National phone numbers, social security numbers, birth dates, names of persons and street
addresses are recognized from token shapes and the words around them, by a conditional random
field trained on the small table below. It labels every token of a text.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm import crf, licenses

BASE_KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = ("national_phone", "social_security", "birth_date", "person", "address")
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Labelled sentences, all invented: [kind text] marks an entity.
LABELLED = """
call me at [national_phone (212) 555-0147] after six
call [national_phone 212-555-0188] for details
phone [national_phone 555-0102] today
my phone number is [national_phone 415.555.0133] thanks
tel [national_phone (030) 555-0199] or write
telephone : [national_phone 020 555 0121] ask for Ann
reach us on [national_phone 312-555-0165] any time
mobile [national_phone (646) 555-0110] home [national_phone (646) 555-0111]
fax : [national_phone (503) 555-0172]
the number [national_phone (974) 555-3436] was busy
ring [national_phone 617 555 0190] tomorrow
social security number [social_security 078-05-1120]
SSN [social_security 219-09-9999] on file
ssn : [social_security 123-45-6789] , valid
his SSN is [social_security 457-55-5462] .
tax form with [social_security 987-65-4320] on it
born [birth_date 12/03/1981] in Lyon
born on [birth_date 1975-08-21] in Kiel
SSN [social_security 219-09-9998] , born on [birth_date 1971-05-06] .
she was born on [birth_date 1988-10-11] .
born on [birth_date 1964-12-30] , two children
born [birth_date 1993-04-17]
date of birth : [birth_date 04.11.1990]
birth date [birth_date 1968-02-09] and name
DOB [birth_date 07/19/1959] , married
dob : [birth_date 31.12.2001]
the meeting is on 2024-03-18 at noon
released on 12/03/2019 with fixes
updated 04.11.2020 by the team
from 2001-01-01 to 2001-12-31 we sold 300
version 3 of the license
version 2.0 applies from 2004
licensed under CC BY - NC 4.0 .
order 4471 shipped 12 boxes
part number 212-555-01 in stock
invoice 2024-0147 is due
the score was 21 - 14 in 1998
pages 112-118 of volume 7
it costs 19.99 or 1,299.00 dollars
token = " 9b0b3c6a43eb78aa99cbd7049c572391524f37a8 "
password = 2594be4dd6d402559f and more
card 9807915762804490 was charged
host 97.51.17.173 answered
at 10:30 and 11:45 on day 3
room 5550102 on floor 12
in 1999 there were 1200 people
chapter 12 section 4.2.1 note 3
call number 813.54 in the library
serial 078051120 and 219099999
the code is 555 in hex
plain words and nothing else here
( see figure 12 ) for more
add 3 ( three ) eggs and 250 g sugar
[national_phone +1 (974) 555-3436] and [national_phone +44 20 7946 0958] are complete
call [national_phone +1 (974) 555-0136] 97.51.17.173 now
and so on . [national_phone +1 (212) 555-0158] 190.13.7.220 the rest
phone [national_phone +1 (646) 555-0117] 4471 1200 was written down
write to [national_phone +49 30 5550 1234] 12 . 4 or not
word [national_phone +1 (503) 555-0190] 2024-03-18 another word
born [birth_date 4 March 1981] in Lyon
she was born on [birth_date 12 July 1975] in Kiel
born on [birth_date March 4 , 1981] , the second child
he was born on [birth_date October 21 , 1969] .
date of birth : [birth_date 3 January 1990]
DOB : [birth_date 17 Sep 1988] , single
born [birth_date 1st of May 1962] near Rome
born on the [birth_date 22nd of November 1957] .
date of birth [birth_date February 9 , 1994]
born in [birth_date August 1971] , he moved north
born [birth_date 30 June 2001] and [birth_date 5 April 2003]
born [birth_date 8 December 1949]
the meeting on 4 March 2021 was short
on July 12 , 2019 we met again
updated 3 January 2020 by the team
the war began in August 1914 and ended on 11 November 1918
in May 2003 the shop opened
my name is [person Jane Doe] and I write
my name is [person Tom Miller] .
My name is [person Oliver Grant] and I live here
contact [person Nina Fox] .
Contact [person Henry Cole] . The shop is open
Contact [person Sarah Young] at the office
My name is [person Anna]
his name is [person Peter Brown] , he said
name : [person Maria Lopez]
Name : [person John Q. Smith]
full name : [person Erik Olsen] , age 41
Mr. [person Smith] called
Mr. [person John Carter] and Mrs. [person Helen Carter]
Ms. [person Lee] is out
Dr. [person Alice Weber] will see you
Dear [person Susan] , thank you
Dear Mr. [person Jones] ,
regards , [person Paul Meyer]
signed by [person Laura Rossi] on Monday
contact [person David Klein] for details
I am [person Karen White] from sales
written by [person Mark Evans]
she lives at [address 12 Baker Street] in London
he lives at [address 48 Old Mill Road] , Leeds
address : [address 7 Elm Avenue] , Springfield
Address : [address 1600 Lincoln Blvd]
ship to [address 221 North Park Lane] today
send it to [address 5 High St] please
we moved to [address 93 Queen Street] last year
office at [address 350 Fifth Avenue] , New York
home address [address 18 Maple Drive]
[person Jane Doe] , [address 4 Oak Road]
the name of the file is Report
name : value and key : Value
the Street was empty and the Road was long
My dear friend , The house is New and Old
Dear all , please read This First
contact us for More details
written by hand In The Old Style
I am Very Happy about It
The Quick Brown Fox Jumps Over It
Read More About Our New Products
In the beginning , The Company sold Boats
He said : No . She left . They came
Great Britain and New York are far away
A word . Another Word , And More . Then it ends .
12 Monkeys and 7 Samurai are films
The Queen spoke . A King & Queen # of old
$ Queen # and & King * or % Prince
The 12 Apostles and 50 States
Licensed under the Apache License , Version 2.0 .
All rights reserved . Released under the MIT License .
"""

#: More labelled sentences: every entity of a kind in every context of that kind. All are invented.
COMBINED = {
    "national_phone": (("(206) 555-0119", "206-555-0119", "206.555.0119", "020 555 0119"), ("fax is {} as always", "mobile {} any day", "tel : {} , or write", "call {}")),
    "birth_date": (("28.08.1972", "03/28/1985", "1979-11-23", "9 June 1967"), ("DOB : {}", "date of birth {}", "birth date : {} , single", "born {} in Oslo")),
    "person": (("Ivan Petrov", "Grace Hill", "Omar Said"), ("contact {} for help", "Mrs. {} is out", "Dear {} , thanks", "written by {} .")),
    "address": (("15 Cherry Road", "402 River Lane", "9 King Drive", "77 Station Street"), ("lives at {} in Bonn", "Address : {}", "ship to {} now")),
}

MONTHS = "January February March April May June July August September October November December".split()
_DIGITS = re.compile(r"[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Every @ with a domain after it, and all address characters before it. Searching from
    the @ keeps long runs of such characters linear."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, (floor := domain.end())
        at = text.find("@", max(at + 1, floor))


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four parts of at most 255 at a time, from the left of each dotted number."""
    for run in _DOTTED.finditer(text):
        parts = list(_runs_of_digits(text, run.start(), run.end()))
        for k in range(0, len(parts) - 3, 4):
            if all(len(p := text[a:b].lstrip("0")) <= 3 and int(p or 0) <= 255 for a, b in parts[k : k + 4]):
                yield parts[k][0], parts[k + 3][1]


def _runs_of_digits(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    for part in text[start:end].split("."):
        yield start, start + len(part)
        start += len(part) + 1


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what follows exact rules, by start, then kind."""
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGITS.search(text):
        found += [("ip", a, b) for a, b in _addresses(text)]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m.group())) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= len(_DIGITS.findall(m.group())) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


@functools.lru_cache(maxsize=1)
def model() -> crf.Model:
    """The model trained on the labelled sentences (about 20 seconds, the same every time)."""
    sentences = []
    dates = [line for m in MONTHS for line in (f"born [birth_date 14 {m} 1977] in Oslo", f"born on [birth_date {m} 14 , 1977] , she", f"on 14 {m} 2020 and {m} 5 , 2021 .")]
    combined = [c.format(f"[{kind} {entity}]") for kind, (entities, contexts) in COMBINED.items() for entity in entities for c in contexts]
    for line in [*LABELLED.strip().splitlines(), *dates, *combined]:
        tokens, labels = [], []
        for kind, inside, outside in re.findall(r"\[(\w+) ([^\]]+)\]|([^\[]+)", line):
            found = crf.TOKEN.findall(inside or outside)
            tokens += found
            labels += [f"{kind}:{'rest' if i else 'first'}" if kind else "outside" for i in range(len(found))]
        sentences.append((["", *tokens, ""], ["outside", *labels, "outside"]))
    for word in ("Ono", "Sela", "Taren", "Moribe", "Lantero"):  # one word over and over is no name
        for before, after in (("", ""), ("word . ", "of of of"), ("words ", "the word"), ("Words . ", ". Words")):
            tokens = crf.TOKEN.findall(before + f"{word} " * 7 + after)
            sentences.append((["", *tokens, ""], ["outside"] * (len(tokens) + 2)))
    for license in ("MIT", "GPL-3.0"):  # prose without personal data, also in capitals, tables, long words and short sentences
        prose = licenses.TEMPLATES[license]
        joined, short = re.sub(r"(\w+) (\w+)", r"\1\2", prose), ". ".join(w.capitalize() for w in re.split(r"(?<=\w{5}) ", prose))
        for text in (prose, prose.upper().replace(" ", "!! "), prose.title().replace(" ", " | "), joined, short):
            tokens = crf.TOKEN.findall(text)
            parts = [tokens[i : i + 14] for i in range(0, len(tokens), 14)]
            sentences += [(["", *part, ""], ["outside"] * (len(part) + 2)) for part in parts]
    return crf.train(sentences)


@functools.lru_cache(maxsize=1)
def _reader() -> crf.Reader:
    return crf.Reader(model())


#: Characters of texts that are labelled together; a longer text is labelled alone.
BATCH_CHARS = 500_000


def _label(texts: list[str], reader: crf.Reader) -> Iterator[list[tuple[str, int, int]]]:
    """What the sequence model finds in each of some texts, which it reads as one run."""
    gap, numbers, starts, size = [reader.number("")] * 2, [], [], 0
    for text in texts:
        starts.append(size + 2)
        numbers.append(np.fromiter(chain(gap, map(reader.number, map(re.Match.group, crf.TOKEN.finditer(text)))), np.int32))
        size += len(numbers[-1])
    found = reader.entities(np.concatenate([*numbers, np.array(gap, np.int32)]))
    k = 0
    for text, start, own in zip(texts, starts, numbers):
        labels = {}
        while k < len(found) and found[k][0] < start + len(own) - 2:
            labels[found[k][0] - start] = reader.model.labels[found[k][1]]
            k += 1
        spans, last = [], -2
        for i, m in enumerate(crf.TOKEN.finditer(text)) if labels else ():
            if i in labels:
                kind, _, place = labels[i].partition(":")
                if place == "rest" and last == i - 1 and spans[-1][0] == kind:
                    spans[-1] = (kind, spans[-1][1], m.end())
                else:
                    spans.append((kind, *m.span()))
                last = i
        yield [s for s in spans if s[0] == "person" or _DIGITS.search(text, s[1], s[2])]


def model_spans(texts: list[str], reader: crf.Reader | None = None) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of what the sequence model finds in each text, in order."""
    found, start, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BATCH_CHARS or i == len(texts) - 1:
            found += _label(texts[start : i + 1], reader or _reader())
            start, size = i + 1, 0
    return found


def spans_of(texts: list[str], reader: crf.Reader | None = None) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of all personal data in each text, by start, then kind."""
    order = {k: i for i, k in enumerate((*BASE_KINDS, *MODEL_KINDS))}
    out = []
    for text, added in zip(texts, model_spans(texts, reader)):
        found = base_spans(text)
        clear = [s for s in added if not any(a < s[2] and s[1] < b for _, a, b in found)] if found else added
        out.append(sorted(found + clear, key=lambda s: (s[1], order[s[0]])))
    return out


def spans(text: Column | str) -> Column:
    """All personal data in a text: an array of (kind, start, end), by start, then kind.

    Offsets count code points, ends are exclusive. Base kinds may overlap each other; what
    the model finds is added only where no base span lies. Null and empty texts have none."""

    fitted = model()  # trained here once, not by every worker

    @F.arrow_udf(SPANS)
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind, reader = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]), crf.Reader(fitted)
        for batch in batches:
            found = spans_of([t or "" for t in batch.to_pylist()], reader)
            yield pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in found], pa.list_(kind))

    return of.asNondeterministic()(text)


def _without(text: str, found: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind; what overlaps an earlier span joins it."""
    parts, at = [], 0
    for kind, start, end in found:
        if start >= at:
            parts += text[at:start], f"[{kind.upper()}]"
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as [EMAIL].

    Overlapping spans become one, named after the first. Texts without any stay as they are,
    nulls included; a column ``n_chars``, if there is one, follows the new text. All rows and
    columns stay."""

    fitted = model()

    @F.arrow_udf("string")
    def cleaned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = crf.Reader(fitted)
        for batch in batches:
            texts = batch.to_pylist()
            found = spans_of([t or "" for t in texts], reader)
            yield pa.array([_without(t, f) if f else t for t, f in zip(texts, found)], pa.string())

    new = docs.withColumn("text", cleaned.asNondeterministic()("text"))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return new
