"""Operators on texts, against libraries, brute force and round trips. All texts are made up."""

from __future__ import annotations

import random
import re
import textwrap

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from jobpulse.llm import licenses, merkle, personal_data, tokens, toxicity

ODD_TEXTS = ["", " ", "\n\n", "a" * 5000, " " * 40 + "x", "é▁中文😀\t\x00.", "<s> </s> <0x41>", "The  same. The  same.", None]


def test_token_ids_equal_the_library(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    codec, draw = tokens.Codec(tokens.read_model(model_path)), random.Random(1)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "1", "é", "▁", "中", "😀", ".", "_", "=", *(library.id_to_piece(i) for i in range(300, 32000, 97))]
    texts = [t for t in ODD_TEXTS if t is not None] + ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(3000)]
    for text in texts:
        ids = np.frombuffer(codec.encode(text), np.int32).tolist()
        assert ids == library.encode(text), repr(text)
        assert codec.decode(ids) == library.decode(ids), repr(text)


def test_token_columns_handle_nulls_and_clashing_names(spark, model_path):
    model = tokens.read_model(model_path)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "ids long, text string")
    out = docs.select("text", tokens.encoder(model)("text").alias("ids")).select("text", "ids", tokens.decoder(model)("ids").alias("back")).collect()
    assert all(r["back"] == (r["text"] or "") for r in out if "▁" not in (r["text"] or ""))
    assert [r["ids"] for r in out if not r["text"]] == [[], []]


def _base_by_patterns(text: str) -> list[tuple[str, int, int]]:
    """The exact kinds as plain regular expressions, quadratic on long runs."""
    digits = lambda m: re.sub(r"[^0-9]", "", m.group())
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(d[::-1])) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m)]
    return sorted(found, key=lambda s: (s[1], list(rules).index(s[0])))


def test_exact_personal_data_equals_plain_patterns():
    draw = random.Random(2)
    parts = [*"0123456789" * 2, *"..-- ()+@@ab_%é\n", "4111111111111111", "192.168.1.1", "a.b@c.de", "+1 (974) 555-0136"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 40)))
        assert personal_data.base_spans(text) == _base_by_patterns(text), repr(text)


def test_model_finds_national_forms_and_leaves_other_numbers():
    found = lambda t: [(k, t[a:b]) for k, a, b in personal_data.model_spans([t])[0]]
    assert found("please call me at (212) 555-0199 now") == [("national_phone", "(212) 555-0199")]
    assert found("his SSN is 123-45-6700, born on 1980-02-03.") == [("social_security", "123-45-6700"), ("birth_date", "1980-02-03")]
    assert found("version 3.0 of 2024-01-02 (see 5), token 9b0b3c6a43eb78aa") == []


def test_model_finds_written_dates_names_and_addresses():
    """The persons and addresses are made up for the test."""
    found = lambda t: [(k, t[a:b]) for k, a, b in personal_data.model_spans([t])[0]]
    assert found("He was born 4 March 1981 in Paris.") == [("birth_date", "4 March 1981")]
    assert found("Dear Mrs. Novak, thank you.") == [("person", "Novak")]
    assert found("She lives at 27 Cedar Street in Boston.") == [("address", "27 Cedar Street")]
    assert found("The report of 4 May 2020 was short.") == []


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "mail ann@example.com now", 24, 5), (1, None, None, 6), (2, "", 0, 7)], "doc_id long, text string, n_chars long, spans int")
    out = sorted(map(tuple, personal_data.redact(docs).collect()), key=str)
    assert out == sorted([(1, "mail [EMAIL] now", 16, 5), (1, None, None, 6), (2, "", 0, 7)], key=str)


def _labelled(n: int, seed: int) -> tuple[list[str], list[str]]:
    draw = random.Random(seed)
    syllables = "the and ing tion er re th ha on es ly".split()
    word = lambda: "".join(draw.choices(syllables, k=draw.randint(1, 4)))
    clean = [" ".join(word() for _ in range(30)) for _ in range(n)]
    insults = ["numbskull", "blockhead", "nitwit", "dimwit"]  # mild ones, for the test
    toxic = [" ".join([word() for _ in range(25)] + draw.choices(insults, k=3)) for _ in range(n)]
    return toxic, clean


def test_toxicity_on_held_out_and_disguised_texts(spark):
    machine, (toxic, clean) = toxicity.train(*_labelled(150, 1)), _labelled(100, 2)
    score = lambda texts: machine.probability(toxicity._worst(machine, {}, texts))
    assert (score(toxic) >= 0.5).mean() > 0.97 and (score(clean) < 0.5).mean() > 0.97
    assert score(["you numbxskull and blockxhead and nitwit"])[0] > 0.5  # inserted letters
    assert score(["you n.u.m.b.s.k.u.l.l and b l o c k h e a d"])[0] > 0.5
    rows = spark.createDataFrame([("",), (None,), ("x" * 9000,)], "text string").select(toxicity.toxicity("text", machine)).collect()
    assert all(0 <= r[0] < 0.5 for r in rows)


def test_training_without_examples_scores_low(spark):
    empty = toxicity.fit(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int"))
    assert empty.probability(toxicity._worst(empty, {}, ["any text"]))[0] < 0.5


@pytest.mark.parametrize("text, license", [
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("Released under the MIT License.", "MIT"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"), ("Released under the Apache License, version 1.1", None),
    ("A driving license is required", None), ("", None),
])
def test_license_wording_decides(text, license):
    found = licenses.notices_of(f"Words before.\n{text}\nWords after.")
    assert [n["license"] for n in found] == ([license] if license else [])


@pytest.mark.parametrize("text, license", [
    ("This project is licensed under the MIT License.", "MIT"), ("This project is licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("This article by Jane Doe is licensed under CC BY 4.0.", "CC-BY-4.0"), ("He studied under MIT professors, who have rights.", None),
])
def test_words_around_a_license_name_do_not_count(text, license):
    assert [n["license"] for n in licenses.notices_of(text)] == ([license] if license else [])


@pytest.mark.parametrize("text, license", [
    ("Available under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Released under CC BY 4.0.", "CC-BY-4.0"), ("Released under MIT.", "MIT"), ("released under mit", "MIT"),
    ("Available under GPLv3.", "GPL-3.0"), ("Published under the 3-clause BSD terms.", "BSD-3-Clause"), ("Distributed under MPL 2.0.", "MPL-2.0"),
    ("Photo: Jane Doe, CC BY 4.0", "CC-BY-4.0"), ("Wir kommen mit.", None),
])
def test_short_names_alone_make_a_notice(text, license):
    assert [n["license"] for n in licenses.notices_of(f"Words before.\n{text}\nWords after.")] == ([license] if license else [])


@pytest.mark.parametrize("text, license", [
    ("SPDX-License-Identifier: MIT", "MIT"), ("# SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"), ("SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
    ("Text under CC BY 3.0.", "CC-BY-3.0"), ("Released under the ISC License.", "ISC"), ("Licensed under LGPL 2.1.", "LGPL-2.1"),
    ("Dieses Werk ist lizenziert unter einer Creative Commons Namensnennung 4.0 International Lizenz.", "CC-BY-4.0"), ("They discuss it under a tree.", None),
])
def test_identifiers_and_further_licenses(text, license):
    assert [n["license"] for n in licenses.notices_of(f"Words before.\n{text}\nWords after.")] == ([license] if license else [])


@pytest.mark.parametrize("license", sorted(licenses.TEMPLATES))
def test_changed_wording_goes_to_the_license_that_saves_most(license):
    """Against all templates compared word by word, without any choice of candidates before."""
    words = licenses.TEMPLATES[license].split()
    changed = " ".join(w if i % 23 != 11 else "whatever" for i, w in enumerate(words))
    saved = licenses.savings(changed)
    assert max((k for k in saved if k in licenses.TEMPLATES), key=saved.get) == license
    assert {n["license"] for n in licenses.notices_of(changed)} == {license}


def test_compression_decides_between_licenses_with_equal_words(monkeypatch):
    text = licenses.TEMPLATES["BSD-2-Clause"]
    licenses.recognize.cache_clear()
    monkeypatch.setattr(licenses, "savings", lambda text, among=None: dict.fromkeys(among or licenses.TEMPLATES, 0))
    assert licenses.notices_of(text) == []
    licenses.recognize.cache_clear()


def test_notices_of_null_and_empty_texts_and_tables(spark):
    rows = spark.createDataFrame([(None, 1), ("", 2), ("Released under MIT.", 3)], "text string, license int")
    got = {r["license"]: [n["license"] for n in r["found"]] for r in rows.select("license", licenses.notices("text").alias("found")).collect()}
    assert got == {1: [], 2: [], 3: ["MIT"]}
    assert rows.limit(0).select(licenses.notices("text")).count() == 0


@pytest.mark.parametrize("license", ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "GPL-2.0", "LGPL-2.1", "LGPL-3.0"])
@pytest.mark.parametrize("width", [70, 5000])
def test_standard_wording_is_one_notice_however_wrapped(license, width):
    wording = textwrap.fill(licenses.TEMPLATES[license], width)
    found = licenses.notices_of(f"Copyright 2020 Jane Doe\n\n{wording}\n\nOther words follow here.")
    assert [(n["license"], n["start"], n["end"]) for n in found] == [(license, 25, 25 + len(wording))]


def test_merkle_edits_and_successors(spark):
    rows = [(1, "one two\nthree four\nfive six"), (5, "a b c d e f\ng h i"), (3, None), (9, "x" * 3000), (5, "a b c d e f\ng h i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("clash"))
    got = merkle.compare_with_next(docs.repartition(3)).collect()
    texts = [t or "" for _, t in sorted(rows, key=lambda r: -r[0])]
    import hashlib

    wanted = sorted(hashlib.sha256(merkle.with_tail_of_next(t, texts[(i + 1) % 5]).encode()).hexdigest() for i, t in enumerate(texts))
    assert sorted(r["edited_sha256"] for r in got) == wanted
    assert len({r["fingerprint"] for r in got if r["doc_id"] == 5}) == 1
    assert merkle.compare_with_next(docs.limit(0)).count() == 0
    a, b = merkle.tree("p\nq\nr\ns"), merkle.tree("p\nq\nR\ns")
    assert merkle.changed_paragraphs(a, b) == [2] and 0 < merkle.likeness(a, b) < 1 == merkle.likeness(a, a)


@pytest.mark.parametrize("length", [100, 136, 300, 3000])
def test_one_inserted_word_leaves_a_text_alike(length):
    draw = random.Random(length)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(length)]
    for place in (0, 1, length // 2, length):
        edited = [*words[:place], "inserted", *words[place:]]
        assert 0.9 < merkle.likeness(merkle.tree(" ".join(words)), merkle.tree(" ".join(edited))) < 1


def test_texts_without_spaces_are_compared_by_character():
    text = "".join(chr(0x4E00 + 7 * i % 5000) for i in range(400))
    assert merkle.likeness(merkle.tree(text), merkle.tree("\u4e01" + text)) > 0.9
    unrelated = "".join(chr(0x6800 + 11 * i % 5000) for i in range(400))
    assert merkle.likeness(merkle.tree(text), merkle.tree(unrelated)) < 0.1
