"""Merkle-tree fingerprints of documents.

Paragraphs (lines) are the tree's branches, grouped into sections; a section ends after a
paragraph whose digest says so, which keeps sections in place when text is added elsewhere.
Equal roots mean equal texts. Where roots differ, comparing branches locates the edits, and
short marks of each paragraph's phrases tell how much two texts share.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.work import Workspace

#: Words, and spaces before the first one. Scripts written without spaces count by the character.
_WORD = re.compile(r"[\u2e80-\u9fff\uac00-\ud7af]\s*|[^\s\u2e80-\u9fff\uac00-\ud7af]+\s*|\s+")
#: One word in so many ends a phrase; a phrase without such a word ends after LONGEST words.
ENDING, LONGEST = 2, 8


def _digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def _marks(paragraph: str) -> list[str]:
    """A mark of four characters for each phrase.

    A phrase ends after a word whose hash says so. Words put in or taken out thus change the
    phrases they stand in and no later ones, however long the paragraph is."""
    marks, mark, length = [], 0, 0
    for word in _WORD.findall(paragraph):
        data = word.encode("utf-8", "replace")
        mark, length = zlib.crc32(data, mark), length + 1
        if length == LONGEST or zlib.crc32(data.rstrip()) % ENDING == 0:
            marks.append(mark)
            mark = length = 0
    if length:
        marks.append(mark)
    text = base64.b64encode(b"".join((m & 0xFFFFFF).to_bytes(3, "big") for m in marks)).decode()
    return [text[i : i + 4] for i in range(0, len(text), 4)]


@dataclass
class Tree:
    """Root, digests of each section's paragraphs, and marks of all phrases."""

    root: str
    sections: list[list[bytes]]
    phrases: list[str]

    @property
    def fingerprint(self) -> str:
        """The root, then the marks (4 characters for each phrase of about two words)."""
        return f"{self.root}:{''.join(self.phrases)}"


def tree(text: str, known: dict[str, tuple[bytes, list[str]]] | None = None) -> Tree:
    """Build a text's tree. Branches in ``known`` are taken from there, new ones added."""
    known = {} if known is None else known
    sections, phrases = [[]], []
    for paragraph in text.split("\n"):
        branch = known.get(paragraph)
        if branch is None:
            branch = known[paragraph] = (_digest(paragraph.encode("utf-8", "replace")), _marks(paragraph))
        sections[-1].append(branch[0])
        phrases += branch[1]
        if branch[0][0] < 32:
            sections.append([])
    root = _digest(b"".join(_digest(b"".join(s)) for s in sections)).hex()
    return Tree(root, sections, phrases)


def likeness(a: Tree, b: Tree) -> float:
    """Share of marks that two trees have in common: 1 for equal texts, 0 for unrelated ones."""
    if a.root == b.root:
        return 1.0
    shared = Counter(a.phrases) & Counter(b.phrases)
    return 2 * sum(shared.values()) / max(1, len(a.phrases) + len(b.phrases))


def changed_paragraphs(a: Tree, b: Tree) -> list[int]:
    """Numbers of b's paragraphs that a doesn't have. Sections that both have are skipped whole."""
    sections, paragraphs = {tuple(s) for s in a.sections}, {p for s in a.sections for p in s}
    changed, at = [], 0
    for section in b.sections:
        if tuple(section) not in sections:
            changed += [at + i for i, p in enumerate(section) if p not in paragraphs]
        at += len(section)
    return changed


def with_tail_of_next(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the beginning of another."""
    cut = len(text) // 3
    return text[: len(text) - cut] + following[:cut]


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, changed_paragraphs int"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by section of the id range, in order, each section's guest last."""
    names = [c.split()[0] for c in RESULT.split(", ")]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64(), pa.int32()]
    before = None
    for batch in batches:
        out = []
        for part, guest, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("part", "guest", "doc_id", "text"))):
            branches: dict = {}
            own = tree(text, branches)
            if before and before[0] == part:
                _, last_id, last_text, last, last_branches = before
                edited = with_tail_of_next(last_text, text)
                new = tree(edited, last_branches)
                out.append((
                    last_id, len(last_text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), last.fingerprint,
                    new.fingerprint, likeness(last, new), likeness(last, own), len(changed_paragraphs(last, new)),
                ))
            before = None if guest else (part, doc_id, text, own, branches)
        columns = list(zip(*out)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited version of it, and compare it with that and its successor.

    Takes ``doc_id`` and ``text`` (null: empty; others are ignored). Documents follow each other
    by descending doc_id, the first after the last; rows without a doc_id come last, repeated ids
    in the order of a hash of their text. The edit replaces a text's last third by the beginning
    of the next one.

    The id range is cut into sections of about equal size. A section gets one guest, the document
    that follows its last, so every text travels once and no task needs another's rows."""
    spark = docs.sparkSession
    work = Workspace(spark, "merkle")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / (8 * tasks) for i in range(1, 8 * tasks)]
    ids = work.save(docs.select(order.alias("place")))
    cuts = np.unique(np.array(ids.agg(F.percentile_approx("place", shares, 100 * tasks)).first()[0] or [], np.int64))

    @F.arrow_udf("int")
    def part(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, places.to_numpy(), side="right").astype(np.int32))

    tops = sorted((r["part"], r["top"]) for r in ids.groupBy(part("place").alias("part")).agg(F.max("place").alias("top")).collect())
    work.close()
    visits = {top: above for (_, top), (above, _) in zip(tops, tops[1:] + tops[:1])}

    @F.arrow_udf("array<struct<part:int,guest:boolean>>")
    def parts(places: pa.Array) -> pa.Array:
        own = np.searchsorted(cuts, places.to_numpy(), side="right").tolist()
        kind = pa.list_(pa.struct([("part", pa.int32()), ("guest", pa.bool_())]))
        return pa.array([
            [{"part": p, "guest": False}, *([{"part": visits[i], "guest": True}] if i in visits else [])]
            for p, i in zip(own, places.to_pylist())
        ], kind)

    dealt = docs.withColumn("place", order).withColumn("to", F.explode(parts("place"))).select("to.part", "to.guest", "place", "doc_id", "text")
    dealt = dealt.repartition(tasks, "part").sortWithinPartitions("part", "guest", F.desc("place"), F.xxhash64("text"))
    return dealt.select("part", "guest", "doc_id", "text").mapInArrow(_compare, RESULT)
