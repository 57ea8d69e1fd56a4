"""Mixing sources to target weights along a training run.

Every source gets a share of the run by weight, and a schedule that moves its share
earlier or later. The source's documents queue in a shuffled but fixed order; a document's
place in the queue is its source's cumulative token demand, and inverting the integrated
schedule turns that demand into a training position between 0 and 1.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.llm.work import Workspace

#: How often a document may be repeated at most.
MAX_REPEATS = 3
#: Weights of the sources in code point order, repeating.
WEIGHTS = (1, 2, 3)
#: For each weight, how its sources' share changes over the run: from 1 - tilt to 1 + tilt times the mean.
TILTS = (-0.5, 0.0, 0.5)
#: Queue sections per source, each summed and ordered on its own so that no source needs one task.
SECTIONS = 4096


def words(text: Column | str) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _source_targets(sized: DataFrame) -> DataFrame:
    """One row per source: its number, size, target, words to take and tilt.

    Shares go by weight; a source whose share passes its limit stops there and the rest is
    shared again. In order of limit per weight the full sources come first, so running sums
    find the level at which the others stand."""
    limit, level = F.col("source_size") * MAX_REPEATS, Window.orderBy("fullness", "source_no")
    every = Window.partitionBy()
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", F.element_at(F.lit(list(WEIGHTS)), (F.col("source_no") % len(WEIGHTS) + 1).cast("int")).cast("double"))
        .withColumn("tilt", F.element_at(F.lit(list(TILTS)), (F.col("source_no") % len(TILTS) + 1).cast("int")))
        .withColumn("fullness", limit / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(every) - F.sum(limit).over(level) + limit)
        .withColumn("per_weight", F.col("rest") / (F.sum("weight").over(every) - F.sum("weight").over(level) + F.col("weight")))
        .withColumn("open", F.col("per_weight") < F.col("fullness"))
        .withColumn("level", F.min(F.when(F.col("open"), F.struct("fullness", "source_no", "per_weight"))).over(every)["per_weight"])
        .withColumn("target", F.when(F.col("open"), F.col("level") * F.col("weight")).otherwise(limit.cast("double")))
        .select("source", "source_no", "source_size", "target", F.round("target").cast("long").alias("demand"), "tilt")
    )


def _position(demand_share: Column, tilt: Column) -> Column:
    """The time t at which (1 - tilt) t + tilt t^2, the integrated schedule, reaches a share."""
    b = 1 - tilt
    return F.when(tilt == 0, demand_share).otherwise((F.sqrt(b * b + 4 * tilt * demand_share) - b) / (2 * tilt))


def training_plan(docs: DataFrame, *carried: str) -> DataFrame:
    """Which documents a mix takes, how many words of each, and when.

    Takes ``doc_id``, ``text`` and ``source`` (others are ignored, except for those ``carried``
    along); returns doc_id, source, size, source_size, target, taken and positions (one per pass
    over the document, ascending), range-sorted by first position with documents that are not taken last. A source's
    taken words sum to its rounded target. Null texts have size 0 and are never taken; null
    is a source of its own. Repeated rows count each. An empty table gives an empty plan."""
    work = Workspace(docs.sparkSession, "mixing")
    sized = work.save(docs.select("doc_id", "source", words("text").alias("size"), F.xxhash64("doc_id").alias("place"), *carried))
    targets = work.save(_source_targets(sized))
    queued = sized.join(targets, sized.source.eqNullSafe(targets.source)).drop(targets.source)
    queued = queued.withColumn("section", F.pmod("place", F.lit(SECTIONS)))
    sections = queued.groupBy("source_no", "section").agg(F.sum("size").alias("section_size"))
    before = Window.partitionBy("source_no").orderBy("section")
    sections = work.save(sections.select("source_no", "section", (F.sum("section_size").over(before) - F.col("section_size")).alias("offset")))
    within = Window.partitionBy("source_no", "section").orderBy("place", "doc_id", "size", *carried).rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("offset") + F.sum("size").over(within) - F.col("size")
    passes = F.floor(F.col("demand") / F.col("source_size"))
    partial = F.greatest(F.lit(0), F.least(F.col("size"), F.col("demand") - F.col("passes") * F.col("source_size") - F.col("start")))
    turns = F.transform(
        F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)),
        lambda i: F.when(
            (F.col("size") > 0) & (i * F.col("source_size") + F.col("start") < F.col("demand")),
            _position((i * F.col("source_size") + F.col("start")) / F.col("demand"), F.col("tilt")),
        ),
    )
    return (
        queued.join(sections, ["source_no", "section"])
        .withColumn("start", start)
        .withColumn("passes", F.when(F.col("source_size") > 0, passes).otherwise(0))
        .withColumn("taken", F.col("passes") * F.col("size") + partial)
        .withColumn("positions", F.filter(turns, lambda t: t.isNotNull()))
        .select("doc_id", "source", "size", "source_size", "target", "taken", "positions", *carried)
        .orderBy(F.expr("get(positions, 0)").asc_nulls_last(), "doc_id")
    )


def _content(docs: DataFrame) -> Column:
    """128 bits that tell rows of different content apart. Maps and variants count as their JSON."""
    parts = [
        F.to_json(F.struct(docs[f"`{f.name}`"])) if re.search("map<|variant", f.dataType.simpleString()) else docs[f"`{f.name}`"]
        for f in docs.schema.fields
    ]
    # Hashes skip nulls, so which columns are null counts too.
    nulls = F.concat(*(F.isnull(p).cast("int").cast("string") for p in parts))
    return F.struct(F.xxhash64(nulls, *parts).alias("a"), F.xxhash64(F.lit("b"), *reversed(parts), nulls).alias("b"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus in training order: each row as often as it is taken, to the nearest
    whole number of passes, with the columns of ``docs``.

    Rows find their turns by their whole content, so missing and repeated doc_ids do no harm.
    Of rows that are equal in every column, one stands for all and takes the turns of each."""
    rows = docs.select(_content(docs).alias("content"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))
    planned = rows.select("content", "row.doc_id", "row.text", "row.source")
    turns = F.explode(F.slice("positions", F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))).alias("position")
    plan = training_plan(planned, "content").where("taken > 0").select("content", turns)
    return rows.dropDuplicates(["content"]).join(plan, "content").orderBy("position").select("row.*")
