"""From raw documents to token ids: filter, remove near-duplicates, mask secrets, mix sources, encode.

Every stage takes the documents that the one before it kept and the folder of the other tables. Its result is written
as Parquet in the session's shared checkpoint folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm import jaccard, mixing, secrets, sentencepiece, toxicity
from stellate.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, learnt from ``labels``, does not reject."""
    model = toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(toxicity.score(docs, model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Rows without an id stay, and so do rows that share an id but differ in their texts.
    """
    kept = jaccard.near_duplicates(docs).filter("component_id = doc_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns).union(docs.filter("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    clean = docs.withColumn("text", secrets.without_secrets("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice.

    Rows are told apart by all they hold, so rows without an id and rows that share one are mixed like others. Rows that are equal
    in every column are taken as often as the mix takes them together.
    """
    key = F.array(F.xxhash64(*docs.columns), F.xxhash64(*docs.columns, F.lit("again")))
    rows = docs.select(key.alias("row"), F.struct(*docs.columns).alias("doc"))
    copies = (mixing.mix_sources(rows.select("row", "doc.text", "doc.source"), id_col="row")
              .groupBy("row").agg(F.sum("copies").cast("int").alias("copies")).filter("copies > 0"))
    return (rows.dropDuplicates(["row"]).join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select("doc.*"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that the mix holds."""
    tokens = sentencepiece.encode(docs, sentencepiece.default_model())
    return tokens.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("secrets", mask_secrets),
          ("mixing", mix), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the token ids."""
    folder, docs = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}", spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
