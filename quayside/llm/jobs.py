"""Corpus jobs over named tables with production settings; each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import languages, lengths, line_rules, mixing, neighbours, packing, quality, simhash, token_files, toxicity
from quayside.llm.tokens import read_vocabulary
from quayside.session import new_run_dir
from quayside.sources.tables import load_table


def held_out(doc_id: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a document's label is kept for testing, so that no model may learn from it.

    True for one in ``folds`` documents: those whose id has the checksum remainder ``fold``.
    """
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs, labels = load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "labels")
    scored = quality.score_documents(docs, labels.where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def toxicity_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected toxicity severity of every document and whether it counts as toxic."""
    docs, labels = load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "labels")
    return toxicity.grade_documents(docs, labels)


def context_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per language and occurring length: documents that fit, tokens in all and after truncation."""
    docs = load_table(spark, base_dir, "documents")
    return lengths.limits_table(lengths.length_histogram(docs, read_vocabulary(), ["lang"]), ["lang"])


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document: 3-word shingles, at most 2 differing bits."""
    return simhash.near_duplicates(load_table(spark, base_dir, "documents"), shingle=3, max_bits=2)


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids to Parquet, read them back, and give each document's place and checksum."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(load_table(spark, base_dir, "documents"), path, read_vocabulary(), end_id=1)
    return token_files.token_digests(spark, path)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document in training sequences of at most 4096 tokens."""
    return packing.pack_documents(load_table(spark, base_dir, "documents"), read_vocabulary(), capacity=4096, end_id=1)


def balanced_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sample of the documents with evened-out shares of source, language and topic."""
    return mixing.sample_mixture(load_table(spark, base_dir, "documents"), read_vocabulary())


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality-rule counts and verdict of every document, with its source as host."""
    return line_rules.judge_documents(load_table(spark, base_dir, "documents"))


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(load_table(spark, base_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from those that are not held out."""
    docs, kept = load_table(spark, base_dir, "documents"), held_out(folds=4, fold=2)
    found = languages.identify_languages(docs, docs.where(~kept))
    return found.select("doc_id", kept.alias("held_out"), "lang_pred", "score")
