"""The corpus operators applied to whole tables of a folder (documents, pages, embeddings, labels)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse import config
from jobpulse.llm import clusters, licenses, merkle, mixing, personal_data, simhash, tokens, toxicity, urls, vectors, warc

TOKENIZER = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """A fifth of the documents, chosen by id, whose labels training never reads."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _toxicity_machine(documents: DataFrame, labels: DataFrame) -> toxicity.Weights:
    return toxicity.fit(documents, labels.where(~_held_out()))


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's token ids and of their decoded text."""
    model = tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    docs = _table(spark, folder, "documents").select("doc_id", tokens.encoder(model)("text").alias("ids"))
    return docs.select("doc_id", "ids", tokens.decoder(model)("ids").alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, as counts, a digest of the exact kinds, and all spans."""
    found = _table(spark, folder, "documents").select("doc_id", personal_data.spans("text").alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id", *map(count, personal_data.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes, in training order."""
    plan = mixing.training_plan(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, and whether training could have seen its label."""
    docs = _table(spark, folder, "documents")
    machine = _toxicity_machine(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity("text", machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


#: Rules of the page filter: host, path beginning, verdict.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may be used, and the rule that decided it."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return urls.judge(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def merkle_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and how near it is to an edited version and to the next document."""
    return merkle.compare_with_next(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    all_vectors = _table(spark, folder, "embeddings").select("vec_id", vectors.quantized("embedding").alias("v"))
    return vectors.top_k(all_vectors, all_vectors.where("vec_id % 100 = 0"), 10)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's cluster and distance after five rounds of exact k-means, with its cluster's totals."""
    usable = _table(spark, folder, "embeddings").select("vec_id", vectors.quantized("embedding", 256).alias("v"))
    members, centroids = clusters.k_means(usable, width=64)
    totals = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row per cluster
    totals = totals.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    about = totals.join(centroids.select("cluster", digest), "cluster")
    return members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives written from the pages hold of each page."""
    archives = warc.write_archives(_table(spark, folder, "pages"), config.new_run_dir(spark, "archives"))
    whole = warc.read_archives(archives, with_data=False).where("last")
    return whole.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents, one row each."""
    found = _table(spark, folder, "documents").select("doc_id", F.explode(licenses.notices("text")).alias("notice"))
    return found.select("doc_id", "notice.*")
