"""Near-duplicate groups by SimHash fingerprints that differ in a few bits.

Search by multi-index hashing: every distinct fingerprint is stored under the value of
each of its two segments.  If two fingerprints differ in at most two bits, then either
a segment of theirs is equal or their first segments differ in one bit.  So the small
Hamming ball around a fingerprint's first segment and its second segment as it stands
are looked up, and what is found there is compared in full.

A segment value that very many fingerprints share would make most of them meet.  Those
that look such a value up are linked in another exact way: each is entered under itself
and under itself with one bit changed, and fingerprints with a common entry are within
two bits of each other.  An entry has 65 possible owners, kept as one bit mask, so it
stays small however many documents are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.operators.components import connected_components
from quayside.session import shared_dir

BITS, SEGMENT, SEED = 64, 32, 42
#: Fingerprints that may be compared with each other because they share a segment value.
CROWD = 200


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Majority bits of the hashes of all runs of ``shingle`` words, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), "<u8")
    ones = np.zeros(BITS, "int64")
    for at in range(0, len(hashes), 8192):
        block = hashes[at : at + 8192].view("u1").reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column; texts without words, and nulls, have fingerprint zero."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint_of(t, shingle) for t in batch], dtype="int64")

    return of(text)


def segment(number: int) -> Column:
    """Value of one of the two segments of ``fp``."""
    return F.shiftrightunsigned("fp", SEGMENT) if number else F.col("fp").bitwiseAND(F.lit((1 << SEGMENT) - 1))


def dealt_out(prints: DataFrame) -> DataFrame:
    """The fingerprints over all partitions: they are few bytes now, but each becomes dozens of rows.

    The key is not the one they are grouped by, as the two steps would become one of few partitions.
    """
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("fp"))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``) that differ in at most ``max_bits`` (1 or 2) bits.

    Returns edges ``a``, ``b`` whose components are those of all such pairs.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    shared_dir(prints.sparkSession)
    prints = dealt_out(prints).checkpoint()
    key = lambda number, value: F.struct(F.lit(number).alias("segment"), value.alias("value"))
    table = prints.select("fp", F.inline(F.array(*[key(n, segment(n)) for n in (0, 1)])))
    flips = F.array(*[F.lit(flip).cast("long") for flip in [0] + [1 << i for i in range(SEGMENT * (max_bits - 1))]])
    ball = F.transform(flips, lambda flip: key(0, segment(0).bitwiseXOR(flip)))
    asked = prints.select("fp", F.inline(F.array_append(ball, key(1, segment(1)))))

    sizes = table.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("n"))
    crowded = sizes.where(F.col("n") > CROWD).drop("n").checkpoint()
    if crowded.isEmpty():
        crossing = None
    else:
        crossing = links_by_changed_bits(asked.join(crowded, ["segment", "value"], "left_semi").select("fp").distinct(), max_bits)
        table = table.join(crowded, ["segment", "value"], "left_anti")
    met = asked.withColumnRenamed("fp", "a").join(table.withColumnRenamed("fp", "b"), ["segment", "value"])
    close = met.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")
    return close if crossing is None else close.unionByName(crossing)


def links_by_changed_bits(prints: DataFrame, max_bits: int) -> DataFrame:
    """The same links, from a table in which no entry is shared by many: each links its owners to the smallest of them."""
    balls = [F.sequence(F.lit(at), F.lit(at + SEGMENT - 1)) for at in range(0, BITS, SEGMENT)]
    owners = dealt_out(prints).select("fp", F.explode(F.concat(F.array(F.lit(-1)), *balls)).alias("bit"))
    one = F.lit(1).cast("long")
    flip = F.when(F.col("bit") < 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftleft", one, F.col("bit")))
    entries = owners.select(F.col("fp").bitwiseXOR(flip).alias("entry"), flip.alias("flip"))
    table = entries.groupBy("entry").agg(F.bit_or("flip").alias("mask"), F.max(F.col("flip") == 0).alias("own"))
    shared = table.where(F.bit_count("mask") + F.col("own").cast("int") > 1)
    if max_bits == 1:
        shared = shared.where("own")
    flips = F.filter(
        F.sequence(F.lit(0), F.lit(BITS - 1)), lambda i: F.call_function("getbit", F.col("mask"), i) == 1
    )
    members = F.transform(flips, lambda i: F.col("entry").bitwiseXOR(F.call_function("shiftleft", one, i)))
    members = F.when(F.col("own"), F.array_append(members, F.col("entry"))).otherwise(members)
    centre = F.col("entry") if max_bits == 1 else F.array_min("all")
    edges = shared.withColumn("all", members).select(centre.alias("a"), F.explode("all").alias("b"))
    return edges.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group, for every row of
    ``docs``; repeated rows come back repeated.  Texts without words share
    fingerprint zero and are grouped like any others.  Rows without a
    ``doc_id`` take part but never name a group, unless it has no other rows.
    Other columns are ignored; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    prints = docs.select(F.col("doc_id").cast("long"), fingerprint(F.col("text"), shingle).alias("fp")).checkpoint()
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(first.select("fp"), max_bits))
    named = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    named = named.select("fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    of = named.join(smallest, "component").select("fp", "component_id")
    return prints.join(of, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
