"""SimHash near-duplicate detection: fingerprints, links and groups.

Two fingerprints link when they differ in at most two bits. Each is mapped to the bit
counts of its 32 two-bit segments. The Manhattan distance of those counts never
exceeds the number of differing bits, so a grid range join over the counts finds every
fingerprint that can have a partner, and only those are compared bit by bit. Both steps
meet in the middle: points at distance two or less share a point at distance one or less
from either, which turns the range join into an equi-join whose size is a fixed multiple
of the fingerprints, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.components import connected_components
from jobpulse.llm.work import Workspace

MAX_BITS = 2


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 when it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle - 1 :])] or [digest(joined, 42)]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = np.array(hashes[at : at + 65536], ">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """SimHash of a text's lower-cased word shingles (XXH64, seed 42), as a long.

    Texts shorter than a shingle hash as a whole; null, empty and blank texts give 0."""

    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint_of(t, shingle) for t in texts.to_pylist()], pa.int64())

    return of.asNondeterministic()(text)


def _segment_counts(fp: Column) -> Column:
    """Bits set in each of the 32 two-bit segments (0, 1 or 2), packed into one long."""
    low = F.lit(0x5555555555555555)
    one, other = fp.bitwiseAND(low), F.shiftrightunsigned(fp, 1).bitwiseAND(low)
    return one.bitwiseXOR(other).bitwiseOR(F.shiftleft(one.bitwiseAND(other), 1))


def _with_partners_in_reach(fps: DataFrame) -> DataFrame:
    """The fingerprints whose segment counts lie within Manhattan distance two of another's."""
    steps = "transform(sequence(0, 62, 2), i -> if((shiftrightunsigned(cell, i) & 3) = {}, null, cell ^ shiftleft({}L, i)))"
    between_0_and_1, between_1_and_2 = steps.format(2, 1), steps.format(0, 3)
    cells = (
        fps.select("fp", _segment_counts(F.col("fp")).alias("cell"))
        .select("fp", F.explode(F.expr(f"concat(array(cell), {between_0_and_1}, {between_1_and_2})")).alias("cell"))
        .where("cell is not null")
    )
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    return cells.join(shared, "cell", "left_semi").select("fp").distinct()


def links(fps: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` differing in at most two bits.

    Fingerprints within one bit of a common point all link to each other, and there are
    at most 65 of them; each gets one link to the smallest, which joins them all."""
    near = _with_partners_in_reach(fps)
    flips = F.expr("concat(array(fp), transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i)))")
    return (
        near.select("fp", F.explode(flips).alias("point"))
        .groupBy("point").agg(F.collect_set("fp").alias("members")).where("size(members) > 1")
        .select(F.array_min("members").alias("a"), F.explode("members").alias("b"))
        .where("a != b").distinct()
    )


def _groups(prints: DataFrame, kept: Workspace) -> DataFrame:
    """For each fingerprint among ``prints`` its group, named by one member, and the group's smallest doc_id."""
    work = Workspace(prints.sparkSession, "simhash")
    classes = work.save(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(links(classes), work)
    linked = work.save(classes.join(roots, classes.fp == roots.node).select("fp", "root", "first_id"))
    smallest = work.save(linked.groupBy("root").agg(F.min("first_id").alias("smallest")))
    linked = linked.join(smallest, "root").select("fp", "root", "smallest")
    named = F.coalesce("root", "fp").alias("group"), F.when(F.isnull("root"), F.col("first_id")).otherwise(F.col("smallest")).alias("component_id")
    groups = kept.save(classes.join(linked, "fp", "left").select("fp", *named))
    work.close()
    return groups


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group documents by linked fingerprints.

    Takes ``doc_id`` and ``text``; returns doc_id, fp (long) and component_id, the smallest
    doc_id reachable over links. Other columns are ignored. Rows with a repeated doc_id
    appear as often as given; rows without one get a group like any other, whose id is
    null only if no member has an id. An empty table gives an empty result."""
    kept = Workspace(docs.sparkSession, "simhash_groups")
    prints = kept.save(docs.select("doc_id", fingerprint("text", shingle).alias("fp")))
    return prints.join(_groups(prints, kept), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Keep one document of each group, that with the smallest doc_id; all columns stay.

    Groups depend on texts alone, so rows that share a doc_id but not a text are judged each by
    itself, and rows without one too; they stand for a group only if no member has an id."""
    kept = Workspace(docs.sparkSession, "simhash_groups")
    content = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    prints = kept.save(docs.select("doc_id", content.alias("content"), fingerprint("text", shingle).alias("fp")))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "content")).alias("first")
    chosen = prints.join(_groups(prints, kept), "fp").groupBy("group").agg(first)
    chosen = kept.save(chosen.select(F.col("first.doc_id").alias("chosen id"), F.col("first.content").alias("chosen content")))
    own = docs.withColumn("content of text", content)
    same = F.col("doc_id").eqNullSafe(F.col("chosen id")) & (F.col("content of text") == F.col("chosen content"))
    return own.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "content of text"]).select(docs.columns)
