"""Prepare documents for training a language model.

Toxic documents go, one document of each group of near copies stays, personal data is
replaced by its kind, the sources are mixed to their target weights in training order, and
the result is encoded. Every stage is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm import mixing, personal_data, queries, simhash, tokens, toxicity
from jobpulse.llm.work import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more; the labels in ``sf_dir`` train the score."""
    machine = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("*", toxicity.toxicity("text", machine).alias("toxicity of text"))
    return scored.where(F.col("toxicity of text") < 0.5).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, in its order."""
    model = tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    ids = docs.select("doc_id", "source", tokens.encoder(model)("text").alias("ids"))
    return ids.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), Workspace(spark, "corpus_pipeline")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
