"""From raw documents to training sequences, in five stages.

Low-quality documents go first (a vote of similar labelled documents, then fixed rules), then
passages that repeat earlier text, then all but one document of each group of near copies;
what is left is cut into sequences for training. Every stage is written as Parquet and read
back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from testtrail.llm import line_dedup, near_dedup, packing, quality_classifier, quality_rules
from testtrail.llm.word_tokens import default_tokenizer
from testtrail.session import checkpoint_dir


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled documents most like them speak for."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality_classifier.with_quality(docs, model, score_col="_score")
    return scored.where(F.col("_score") >= quality_classifier.ACCEPTED).select(docs.columns)


def accept_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet every rule on length, symbols, stop words and lines."""
    verdict = quality_rules.let(quality_rules.measures(F.col("text")), lambda m: quality_rules.accepted(m))
    return docs.where(verdict)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that stood in an earlier one; a document of which nothing is left goes."""
    left = line_dedup.without_repeats(docs).where("removed_lines = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    extra = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(extra.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two length, none of which crosses documents."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality classifier", accept_quality),
    ("quality rules", accept_rules),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is kept in the shared folder."""
    base = f"{checkpoint_dir(spark).rstrip('/')}/corpus/{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
