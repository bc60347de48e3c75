"""Pack documents into fixed-length training sequences with the sum-of-squares rule.

A document longer than a sequence is cut into full pieces and a rest; nothing
else is cut.  The rule keeps, for every free length g, the number N(g) of open
sequences with exactly g tokens free, and puts each piece where the sum of
N(g) squared becomes smallest.  Open sequences then spread over all free
lengths, so whatever length comes next finds a sequence that it fills.

Pieces are dealt by a hash of their document's id, their place in it and their
content into groups of bounded text size.  Each group is packed by one task, so no
task sees the whole corpus, nor all of a very long document or of an id that many
rows share.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tokens import in_slices, text_encoder

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece, longest pieces placed first.

    Moving a sequence from free length g to g - s changes the sum of squares
    by 2 * (N(g - s) - N(g) + 1), or by 1 - 2 * N(g) if the piece fills it.
    Ties go to the tightest fit.  A sequence is opened only when no open one has
    room, because the aim is as few sequences as possible.
    """
    bins, offsets = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    count = np.zeros(capacity + 1, "int64")
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    never = np.iinfo("int64").max
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        now = count[size:capacity]
        change = 2 * (count[: capacity - size] - now + 1)
        if len(change):
            change[0] = 1 - 2 * now[0]
            change[now == 0] = never
            best = int(change.argmin())
        if len(change) and change[best] != never:
            gap = size + best
            number = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, number, used = capacity, used, used + 1
        bins[i], offsets[i] = number, capacity - gap
        left = gap - size
        if left:
            open_bins[left].append(number)
            count[left] += 1
    return bins, offsets


def cut_into_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """One row per piece of every encoded document, with the checksum of its ids and, if asked, the ids."""
    schema = PIECE_COLUMNS + (", ids binary" if with_ids else "")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(vocabulary), np.uint32(end_id).tobytes()
        for batch in in_slices(batches):
            rows = []
            for doc, tokens in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist()), strict=True):
                ids = b"".join([tokens, end])
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part), *[part] * with_ids))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            columns = list(zip(*rows, strict=True)) or [[]] * (5 + with_ids)
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=False)]
            yield pa.RecordBatch.from_arrays(arrays, names[: len(arrays)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = 4096,
    end_id: int = 1,
    group_bytes: int = 16 << 20,
    with_ids: bool = False,
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    its document before it), ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` (its place there) and, with ``with_ids``, its ``ids``.

    A null or empty text is the end id alone.  Repeated rows are placed once
    each; a null ``doc_id`` is kept.  Other columns are ignored.  An empty table
    gives no rows.
    """
    total = docs.agg(F.sum(F.octet_length("text") + F.lit(1))).first()[0] or 0
    groups = total // group_bytes + 1
    pieces = cut_into_pieces(docs, vocabulary, capacity, end_id, with_ids)
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    extra = ", ids array<int>" if with_ids else ""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        number, offset = place_by_squares(group["length"].to_numpy(), capacity)
        if with_ids:
            group["ids"] = [np.frombuffer(x, "<i4") for x in group["ids"]]
        return group.assign(sequence_id=group["bucket"] * (1 << 40) + number, offset=offset).drop(columns="bucket")

    order = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    packed = dealt.groupBy("bucket").applyInPandas(pack, PIECE_COLUMNS + extra + ", sequence_id long, offset long")
    return packed.select(*order, *["ids"] * with_ids)
