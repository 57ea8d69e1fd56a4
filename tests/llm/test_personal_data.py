"""The sequence model for personal data: held-out sentences and its decoder. All data are made up for the test."""

from __future__ import annotations

import itertools
import re

import numpy as np

from jobpulse.llm import crf, personal_data

#: Sentences that training doesn't read: [kind text] marks an entity.
LABELLED = """
you can call [national_phone (312) 555-0143] until nine
our fax is [national_phone 206-555-0119] as before
tel : [national_phone 040 555 0177] , ask for the manager
mobile [national_phone 702.555.0164] any day
ring me on [national_phone +1 (415) 555-0122] 10.20.30.40 tonight
his SSN is [social_security 321-54-9876] .
social security number : [social_security 111-22-3333] , checked
born on [birth_date 1979-11-23] , single
DOB : [birth_date 03/28/1985]
she was born on [birth_date 9 June 1967] in Bergen
born [birth_date October 2 , 1991] near Turin
date of birth [birth_date 15.08.1972]
my name is [person Clara Stone] and I sing
Dear Mr. [person Baker] , thank you for writing
Mrs. [person Ellen Wood] is on leave
contact [person Victor Hale] for a visit
signed by [person Rosa Marin] on Friday
he lives at [address 31 Willow Road] in Bristol
ship to [address 870 Harbor Avenue] today
Address : [address 64 Mill Lane]
the fair on 7 June 2018 was wet
page 312-318 of the second volume
release 4.2.1 came on 2022-05-17
The Old Mill is a Hotel . It has 31 rooms
Tavel Tavel Tavel Tavel Tavel Tavel
order 5551 has 14 parts at 12.50 each
the song Queen Of Hearts came third
In June The Show moved to Rome
the office fax is [national_phone 718-555-0150] since May
leave a message at [national_phone (847) 555-0129] please
telephone [national_phone 0161 555 0183] for tickets
dial [national_phone +1 (303) 555-0147] 8.8.4.4 first
the form shows SSN [social_security 555-12-3456] twice
he was born on [birth_date 14/07/1958] in Nice
date of birth : [birth_date 21 April 1999] , student
birth date [birth_date 1987-01-30] was missing
Dear [person Monica] , see you soon
Ms. [person Julia Frost] called again
written by [person Henrik Dahl] in spring
my name is [person Pedro Ruiz] , hello
she lives at [address 52 Garden Street] , York
send it to [address 6 Victoria Road] today
the race on 3 May 2015 had 412 starters
Chapter 7 Of The Long Book ends on page 220
we paid 206.55 for 12 chairs and 4 tables
Korim Korim Korim Korim , Korim Korim
"""


def test_most_held_out_entities_are_found_whole():
    texts, marked = [], set()
    for number, line in enumerate(LABELLED.strip().splitlines()):
        text = ""
        for kind, inside, outside in re.findall(r"\[(\w+) ([^\]]+)\]|([^\[]+)", line):
            if kind:
                marked.add((number, kind, len(text), len(text) + len(inside)))
            text += inside or outside
        texts.append(text)
    found = {(i, *span) for i, spans in enumerate(personal_data.model_spans(texts)) for span in spans}
    assert len(found & marked) >= 0.9 * len(found)
    assert len(found & marked) >= 0.8 * len(marked)


def test_a_repeated_word_is_no_name_and_a_number_before_another_is_whole():
    found = lambda t: [(k, t[a:b]) for k, a, b in personal_data.spans_of([t])[0]]
    assert found("Velor. " + "Velor " * 40 + "of of of") == []
    assert found("Words +1 (826) 555-0181 190.13.7.22 words") == [("national_phone", "+1 (826) 555-0181"), ("ip", "190.13.7.22")]


def test_decoder_finds_the_best_of_all_paths():
    draw = np.random.default_rng(1)
    model = crf.Model(["outside", "a", "b"], {})
    model.move = draw.normal(size=(3, 3))
    score = draw.normal(size=(6, 3, 20))
    for run, path in enumerate(model.decode(score).T):
        total = lambda p: sum(score[t, x, run] for t, x in enumerate(p)) + sum(model.move[x, y] for x, y in itertools.pairwise(p))
        assert tuple(path) == max(itertools.product(range(3), repeat=6), key=total)


def test_spans_of_null_and_empty_texts_and_tables(spark):
    rows = spark.createDataFrame([(None, 1), ("", 2), ("ann@example.com", 3)], "text string, kind int")
    got = {r["kind"]: [tuple(s) for s in r["found"]] for r in rows.select("kind", personal_data.spans("text").alias("found")).collect()}
    assert got == {1: [], 2: [], 3: [("email", 0, 15)]}
    assert rows.limit(0).select(personal_data.spans("text")).count() == 0
