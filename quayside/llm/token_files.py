"""Token ids in Parquet: one list column beside small columns that can be read alone.

Files hold documents in ascending ``doc_id`` order.  Ids are dictionary-encoded
(a vocabulary fits the dictionary, so each id takes about two bytes), the other
columns fall back to delta encoding.  Row groups and pages are kept small and
carry column indexes, so a reader of a few documents, or of lengths only, skips
the rest.

Columns: ``doc_id``, ``part`` (the writing task, ascending with ``doc_id``),
``part_start`` (ids before the document in its part), ``n_tokens``, ``ids``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tokens import in_slices, text_encoder

FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1) -> None:
    """Encode every whole text, close it with ``end_id`` and write the ids to ``path``.

    A null or empty text is the end id alone.  Repeated rows are written once
    each; a null ``doc_id`` comes first.  Other columns are ignored.  An empty
    table gives files without rows.
    """

    def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(vocabulary), np.uint32(end_id).tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in in_slices(batches):
            ids = encode(batch.column(1).to_pylist())
            n = np.array([len(x) // 4 + 1 for x in ids], "int64")
            ends = np.cumsum(n)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], ends]), pa.int32()),
                pa.Array.from_buffers(pa.int32(), int(n.sum()), [None, pa.py_buffer(b"".join(chain.from_iterable(zip(ids, repeat(end)))))]),
            )
            parts = pa.array(np.full(len(n), part), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), parts, pa.array(start + ends - n), pa.array(n), lists],
                ["doc_id", "part", "part_start", "n_tokens", "ids"],
            )
            start += int(n.sum())

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(
        encode_part, "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
    )
    encoded.write.options(**FORMAT).parquet(path)


def read_tokens(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Documents of the files, or those with ``first <= doc_id <= last``; other row groups and pages are skipped."""
    rows = spark.read.parquet(path)
    if first is not None:
        rows = rows.where(F.col("doc_id") >= first)
    return rows if last is None else rows.where(F.col("doc_id") <= last)


def part_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Ids before each part, from the small columns alone: one row per written part."""
    totals = spark.read.parquet(path).groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: per document ``doc_id``, ``start`` in the whole id stream, ``n_tokens``, ``ids_crc32``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            at = lists.offsets.to_numpy() * 4
            ids = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            n = pa.array(np.diff(at) // 4, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], n, pa.array(crc, pa.int64())], ["doc_id", "part", "part_start", "n_tokens", "ids_crc32"]
            )

    read = spark.read.parquet(path).select("doc_id", "part", "part_start", "ids")
    each = read.mapInArrow(digest, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return each.join(part_offsets(spark, path), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"
    )
