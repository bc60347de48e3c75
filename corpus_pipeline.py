"""Prepare a training corpus: filter, de-duplicate, mix and pack documents.

``run`` applies the stages in order.  Every stage is written as Parquet to shared
storage and read again by the next, so a lost executor never costs more than the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm import mixing, packing, quality, simhash, toxicity
from quayside.llm.jobs import held_out
from quayside.llm.tokens import read_vocabulary
from quayside.session import new_run_dir
from quayside.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit_severity(docs, load_table(spark, sf_dir, "labels"))
    limit = model.toxic_from() if model else 1.0
    return docs.where(toxicity.expected_severity(F.col("text"), model) < limit)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score at least 0.5 for quality."""
    model = quality.fit_quality(docs, load_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id count as copies; rows without one are compared by text.
    """
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy(F.xxhash64("text"))
    copy = "_copy" + "_" * max(map(len, docs.columns))
    left = docs.join(others, "doc_id", "left_anti").withColumn(copy, F.row_number().over(same))
    return left.where(F.col(copy) == 1).drop(copy)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with evened-out token shares of source, language and topic."""
    weighed = mixing.weigh_documents(docs, read_vocabulary())
    return docs.join(weighed.where("NOT sampled").select("doc_id").distinct(), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens: the pieces of each document with their ids and places."""
    return packing.pack_documents(docs, read_vocabulary(), capacity=4096, end_id=1, group_bytes=4 << 20, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; the packed pieces read back from storage."""
    docs, base = load_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
