"""Nearest neighbours by adaptive dimension scan within probed lists.

Vectors are split into lists by their nearest centre, and each query looks into
the lists whose centres are nearest to it.  Inside a list, vectors are rotated at
random and stored in blocks of columns.  After each block the distance so far is
an estimate of the whole one; a hypothesis test drops candidates that are very
unlikely to be near enough, so most of them are never read to the end.

How many lists to probe is measured: for a bounded sample of queries the true
neighbours among all vectors are found, and enough lists are probed to hold the
wanted share of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import shared_dir

BLOCK = 16
#: How many standard errors a partial distance must exceed the limit by before its candidate is dropped.
CAUTION = 2.1
#: Vectors scanned by one task at a time; longer lists are cut into slices.
SLICE = 4096


def usable(vector: Column) -> Column:
    """Whether a vector is there, not zero, and has no missing or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def as_matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype("float64")


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


@dataclass
class ListIndex:
    """Centres of the lists, the rotation, and a sample of vectors that bounds how far a neighbour can be."""

    centres: np.ndarray
    rotation: np.ndarray
    sample: np.ndarray
    sample_ids: np.ndarray

    def nearest_lists(self, vectors: np.ndarray, n: int) -> np.ndarray:
        return np.argsort(squared_distances(vectors, self.centres), axis=1, kind="stable")[:, :n]

    def first_guess(self, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest vectors of the sample: ids and exact distances."""
        exact = np.sqrt(((self.sample - vector) ** 2).sum(axis=1))
        best = np.lexsort((self.sample_ids, exact))[:k]
        return self.sample_ids[best], exact[best]


def fit_lists(sample: np.ndarray, ids: np.ndarray, lists: int, seed: int = 11) -> ListIndex:
    """K-means centres and a random rotation from a bounded sample of vectors."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.permutation(len(sample))[:lists]]
    for _ in range(12):
        own = squared_distances(sample, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        count = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    rotation, _ = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))
    return ListIndex(centres, rotation, sample[:2000], ids[:2000])


def scan(query: np.ndarray, blocks: list[np.ndarray], limit: float, size: int) -> np.ndarray:
    """Places of the candidates that no test dropped, for a rotated query and a squared distance limit."""
    alive, so_far, seen = np.arange(len(blocks[0])), np.zeros(len(blocks[0])), 0
    for block in blocks:
        step = block[alive] - query[seen : seen + block.shape[1]]
        so_far = so_far + np.einsum("ij,ij->i", step, step)
        seen += block.shape[1]
        allowed = limit * (1 + CAUTION / np.sqrt(seen)) ** 2 * seen / size if seen < size else limit * (1 + 1e-9) + 1e-12
        stays = so_far <= allowed
        alive, so_far = alive[stays], so_far[stays]
    return alive


def nearest(
    vectors: DataFrame, queries: str, k: int = 10, recall: float = 0.97, fit_rows: int = 20_000, test_queries: int = 200
) -> DataFrame:
    """The ``k`` nearest vectors by Euclidean distance for every row that meets the SQL condition ``queries``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the distance in double precision; ties
    go to the smaller ``vec_id`` and a query is never its own neighbour.

    Centres come from about ``fit_rows`` vectors and the number of probed lists
    from about ``test_queries`` queries; every vector is indexed and every query
    answered.  Equal vectors are searched once, with as many ids kept as can
    matter, so masses of copies cost nothing.  Unusable vectors, and those whose
    length is not the commonest one, take no part; rows that repeat an id and
    vector count once.  Other columns are ignored; without usable vectors there
    are no rows.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), F.expr(queries).alias("asks")).where(usable(F.col("v")))
    lengths = good.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return spark.createDataFrame([], schema)
    size = lengths.d
    good = good.where(F.size("v") == size)

    copies = Window.partitionBy("v").orderBy("vec_id")
    kept = good.groupBy("v", "vec_id").agg(F.max("asks").alias("asks"))
    table = kept.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "v", "copy").checkpoint()
    asked = kept.where("asks").select("vec_id", "v")
    probes = asked.groupBy("v").agg(F.min("vec_id").alias("q")).checkpoint()
    total, n_probes = table.count(), probes.count()
    if not n_probes:
        return spark.createDataFrame([], schema)

    pick = lambda rows, column, wanted, all_: rows.where(
        F.pmod(F.xxhash64(column, F.lit("pick")), F.lit(1 << 30)) < int(min(1.0, wanted / all_) * (1 << 30))
    )
    chosen = pick(table.where("copy = 1"), "vec_id", fit_rows, total).select("vec_id", "v").toPandas().sort_values("vec_id")
    if chosen.empty:
        chosen = table.where("copy = 1").limit(1).select("vec_id", "v").toPandas()
    index = fit_lists(as_matrix(chosen["v"]), chosen["vec_id"].to_numpy(), int(max(1, min(np.sqrt(total), 16_384, len(chosen) // (k + 1)))))
    lists = len(index.centres)

    tested = pick(probes, "q", test_queries, n_probes).toPandas().sort_values("q")
    tries = lists
    if len(tested):
        asks, ids = as_matrix(tested["v"]), tested["q"].to_numpy()
        order = np.argsort(index.nearest_lists(asks, lists), axis=1)

        def true_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                x = as_matrix(b["v"])
                d, own = squared_distances(asks, x), index.nearest_lists(x, 1)[:, 0]
                d[b["vec_id"].to_numpy() == ids[:, None]] = np.inf
                best = np.argsort(d, axis=1)[:, :k]
                at = np.repeat(np.arange(len(asks)), best.shape[1])
                yield pd.DataFrame({"q": ids[at], "d": d[at, best.ravel()], "tries": order[at, own[best.ravel()]] + 1})

        closest = Window.partitionBy("q").orderBy("d")
        found = table.mapInPandas(true_neighbours, "q long, d double, tries int").where(F.col("d") < float("inf"))
        needed = found.withColumn("r", F.row_number().over(closest)).where(F.col("r") <= k).select("tries").toPandas()["tries"]
        tries = int(np.ceil(np.quantile(needed, recall))) if len(needed) else lists

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"vec_id": b["vec_id"], "v": b["v"], "list": index.nearest_lists(as_matrix(b["v"]), 1)[:, 0]})

    listed = table.select("vec_id", "v").mapInPandas(assign, "vec_id long, v array<double>, list int").checkpoint()
    slices = np.ones(lists, "int64")
    for r in listed.groupBy("list").count().collect():
        slices[r.list] = r["count"] // SLICE + 1

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            v = as_matrix(b["v"])
            near, guesses = index.nearest_lists(v, tries), [index.first_guess(x, k + 1)[1] for x in v]
            reach = [g[-1] ** 2 if len(g) > k else np.inf for g in guesses]
            rows = [(q, x, r, j, s) for q, x, r, js in zip(b["q"], b["v"], reach, near, strict=True) for j in js for s in range(slices[j])]
            yield pd.DataFrame(rows, columns=["q", "v", "reach", "list", "slice"])

    slice_of = F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(slices.tolist()), F.col("list") + 1)).cast("int")
    stored = listed.withColumn("slice", slice_of).groupBy("list", "slice")
    sent = probes.mapInPandas(probe, "q long, v array<double>, reach double, list int, slice int").groupBy("list", "slice")

    def search(asks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asks) and len(rows):
            x, ids = as_matrix(rows["v"]), rows["vec_id"].to_numpy()
            turned = x @ index.rotation
            blocks = [np.ascontiguousarray(turned[:, i : i + BLOCK]) for i in range(0, size, BLOCK)]
            for q, v, reach in zip(asks["q"], as_matrix(asks["v"]), asks["reach"], strict=True):
                alive = scan(v @ index.rotation, blocks, reach, size)
                exact = np.sqrt(((x[alive] - v) ** 2).sum(axis=1))
                best = np.lexsort((ids[alive], exact))[: k + 1]
                out.append(pd.DataFrame({"q": q, "vec_id": ids[alive][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"q": [], "vec_id": [], "score": []})

    def guess(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for q, v in zip(b["q"], as_matrix(b["v"]), strict=True):
                ids, exact = index.first_guess(v, k + 1)
                yield pd.DataFrame({"q": q, "vec_id": ids, "score": exact})

    # The first guesses stay candidates, so a query never ends with fewer answers than there are vectors.
    hit = "q long, vec_id long, score double"
    hits = sent.cogroup(stored).applyInPandas(search, hit).unionByName(probes.mapInPandas(guess, hit))
    hits = hits.groupBy("q", "vec_id").agg(F.min("score").alias("score"))
    best = Window.partitionBy("q").orderBy("score", "vec_id")
    top = hits.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1)
    answers = top.groupBy("q").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("found"))
    members = asked.join(probes, "v").select(F.col("vec_id").alias("query_id"), "q").join(answers, "q")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = members.select("query_id", F.posexplode(others).alias("at", "hit"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
