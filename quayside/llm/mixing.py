"""Mix documents to target shares of source, language and topic.

Token totals per combination of source, language and topic are scaled, one
margin after the other, until every margin has its target share (iterative
proportional fitting).  The factor that each combination ends with, brought to
the wanted total, is the probability with which its documents are sampled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tokens import SLICE, text_encoder
from quayside.session import shared_dir

MARGINS = ("source", "lang", "topic")
#: Width of the token-id histogram that stands for a text when topics are told apart.
WIDTH = 256


def topic_vector(ids: bytes | memoryview) -> np.ndarray:
    """Damped histogram of a text's token ids, of length one; zero for a text without tokens."""
    counts = np.sqrt(np.bincount(np.frombuffer(ids, "<u4") % WIDTH, minlength=WIDTH))
    return counts / max(np.linalg.norm(counts), 1e-12)


def read_vectors(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f4").reshape(-1, WIDTH).astype("float64")


@dataclass
class TopicModel:
    """Topic centres, and the usual vector of each language, which is taken off so that topics cut across languages."""

    centres: np.ndarray
    usual: dict[str | None, np.ndarray]

    def centred(self, x: np.ndarray, langs: pd.Series) -> np.ndarray:
        """Vectors less what is usual in their language, of length one."""
        codes, names = pd.factorize(langs.astype(object).where(langs.notna(), None), use_na_sentinel=False)
        x = x - np.array([self.usual[None if pd.isna(n) else n] for n in names]).reshape(-1, WIDTH)[codes]
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    def topics(self, x: np.ndarray, langs: pd.Series) -> np.ndarray:
        return (self.centred(x, langs) @ self.centres.T).argmax(axis=1)


def class_sums(profiles: DataFrame, model: TopicModel | None = None) -> dict[str | int | None, np.ndarray]:
    """Sum of the vectors of each topic, or of each language without a ``model``, and last their number.

    Every partition adds up its own rows first.  Sums are of whole numbers, so
    they do not depend on the order of rows.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                b = batch.iloc[at : at + 2_000]
                x, keys = read_vectors(b["v"]), b["lang"]
                if model:
                    x, keys = model.centred(x, keys), pd.Series(model.topics(x, keys))
                codes, names = pd.factorize(keys.astype(object).where(keys.notna(), None), use_na_sentinel=False)
                x = np.rint(np.column_stack([x, np.ones(len(x))]) * (1 << 20))
                for k, name in enumerate(names):
                    name = None if pd.isna(name) else str(name)
                    sums[name] = sums.get(name, 0) + x[codes == k].sum(axis=0)
        if sums:
            yield pd.DataFrame({"key": list(sums), "total": [v.astype("int64") for v in sums.values()]})

    parts = profiles.select("lang", "v").mapInPandas(add_up, "key string, total array<long>")
    rows = parts.select("key", F.posexplode("total").alias("i", "x")).groupBy("key", "i").agg(F.sum("x").alias("x")).collect()
    sums: dict = {}
    for r in rows:
        sums.setdefault(int(r.key) if model else r.key, np.zeros(WIDTH + 1))[r.i] = r.x / (1 << 20)
    return sums


def moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The centres in the direction of their members' sums; those without members stay."""
    size = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.where(size > 1e-9, sums / np.maximum(size, 1e-12), centres)


def fit_topics(profiles: DataFrame, topics: int = 8, start_rows: int = 4_000, seed: int = 5, rounds: int = 25) -> TopicModel:
    """Topics by k-means over the vectors ``v`` of all documents.

    About ``start_rows`` of them give the centres to start from.  Rounds over all
    documents then move the centres until they rest.
    """
    sums = class_sums(profiles)
    model = TopicModel(np.zeros((1, WIDTH)), {lang: v[:-1] / v[-1] for lang, v in sums.items()})
    share = min(1.0, start_rows / max(1, sum(v[-1] for v in sums.values())))
    picked = profiles.where(F.pmod(F.xxhash64("doc_id", "v"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = sorted(((bytes(r.v), r.lang) for r in picked.select("v", "lang").collect()), key=lambda r: (r[0], r[1] or ""))
    if not rows:
        return model
    x = model.centred(read_vectors([v for v, _ in rows]), pd.Series([lang for _, lang in rows], dtype=object))
    centres = x[np.random.default_rng(seed).permutation(len(x))[:topics]]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(axis=1)
        centres = moved(centres, np.array([x[nearest == k].sum(axis=0) for k in range(len(centres))]))
    for _ in range(rounds if share < 1 else 0):
        model = TopicModel(centres, model.usual)
        sums = class_sums(profiles, model)
        centres = moved(centres, np.array([sums.get(k, np.zeros(WIDTH + 1))[:-1] for k in range(len(centres))]))
        if np.abs(centres - model.centres).max() < 1e-3:
            break
    return TopicModel(centres, model.usual)


def rake(totals: np.ndarray, margins: list[np.ndarray], targets: list[np.ndarray], rounds: int = 200) -> np.ndarray:
    """Factor per cell that gives every margin its target shares.

    ``margins[m][i]`` is the class of cell ``i`` in margin ``m`` and
    ``targets[m]`` the share of each class; shares of classes without tokens
    go to the others in proportion.
    """
    factors = np.ones(len(totals))
    for _ in range(rounds):
        worst = 0.0
        for of, share in zip(margins, targets, strict=True):
            now = np.bincount(of, totals * factors, minlength=len(share))
            wanted = np.where(now > 0, share, 0)
            scale = np.divide(wanted / wanted.sum() * now.sum(), now, out=np.ones(len(now)), where=now > 0)
            factors, worst = factors * scale[of], max(worst, np.abs(scale - 1).max())
        if worst < 1e-9:
            break
    return factors


def sampling_rates(totals: np.ndarray, factors: np.ndarray, keep: float) -> np.ndarray:
    """Probabilities in proportion to the factors, at most 1, that keep the share ``keep`` of all tokens."""
    low, high = 0.0, 1 / factors.min()
    for _ in range(100):
        middle = (low + high) / 2
        if (np.minimum(1, middle * factors) * totals).sum() < keep * totals.sum():
            low = middle
        else:
            high = middle
    return np.minimum(1, high * factors)


def rake_table(cells: DataFrame, keep: float, rounds: int = 200) -> DataFrame:
    """``cells`` with the ``probability`` that ``rake`` and ``sampling_rates`` give, for any number of cells.

    ``cells`` has a text column per margin, the tokens ``n``, and as ``share_0``,
    ``share_1`` and so on the wanted share of the cell's value in each margin, in
    the order of raking.
    """
    margins = [c for c in cells.columns if c != "n" and not c.startswith("share_")]
    cells = cells.withColumn("factor", F.lit(1.0))
    for _ in range(rounds):
        for i, m in enumerate(margins):
            now = F.sum(F.col("n") * F.col("factor"))
            scale = F.coalesce(F.try_divide(F.first(f"share_{i}"), now), F.lit(1.0))
            by = cells.groupBy(F.col(m).alias("value")).agg(scale.alias(f"scale_{i}"), (now > 0).alias(f"live_{i}"))
            cells = cells.join(by, F.col(m).eqNullSafe(F.col("value"))).drop("value")
            cells = cells.withColumn("factor", F.col("factor") * F.col(f"scale_{i}"))
        cells = cells.checkpoint()
        ends = [f(F.when(F.col(f"live_{i}"), F.col(f"scale_{i}"))) for i in range(len(margins)) for f in (F.min, F.max)]
        found = cells.agg(*ends).first()
        cells = cells.drop(*[f"{c}_{i}" for i in range(len(margins)) for c in ("scale", "live")])
        if all(high - low < 1e-9 * high for low, high in zip(found[::2], found[1::2], strict=True)):
            break
    total, now = cells.agg(F.sum("n"), F.sum(F.col("n") * F.col("factor"))).first()
    cells = cells.withColumn("factor", F.greatest(F.col("factor") * F.lit(total / now), F.lit(1e-12)))
    rate, higher = 0.0, keep
    while higher > rate * (1 + 1e-12):  # rises to the wanted total in a few steps, as ever more cells are kept whole
        rate, whole = higher, F.col("factor") * F.lit(higher) >= 1
        full, part = cells.agg(F.sum(F.when(whole, F.col("n"))), F.sum(F.when(~whole, F.col("n") * F.col("factor")))).first()
        higher = (keep * total - (full or 0)) / part if part else rate
    return cells.select(*margins, F.least(F.lit(1.0), F.col("factor") * F.lit(rate)).alias("probability"))


def wanted_shares(cells: DataFrame, order: list[str], targets: Mapping[str, Mapping], flatten: float) -> DataFrame:
    """``cells`` with the wanted share of each margin's value, as ``rake_table`` takes them."""
    for i, m in enumerate(order):
        values = cells.groupBy(F.col(m).alias("value")).agg(F.pow(F.sum("n"), F.lit(flatten)).alias("share"))
        if m in targets:
            given = [(str(k), float(v)) for k, v in targets[m].items()]
            given = cells.sparkSession.createDataFrame(given, "value string, given double")
            values = values.join(given, "value", "left").select("value", F.coalesce("given", F.lit(0.0)).alias("share"))
        values = values.checkpoint()
        share = F.col("share") / F.lit(values.agg(F.sum("share")).first()[0])
        cells = cells.join(values.select("value", share.alias(f"share_{i}")), F.col(m).eqNullSafe(F.col("value"))).drop("value")
    return cells.select(*order, "n", *[f"share_{i}" for i in range(len(order))]).checkpoint()


def drawn(named: DataFrame, rates: DataFrame) -> DataFrame:
    """The rows with the probability of their combination and whether they are sampled."""
    same = F.col("_source").eqNullSafe(F.col("s")) & F.col("_lang").eqNullSafe(F.col("l")) & F.col("_topic").eqNullSafe(F.col("t"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rated = named.join(rates, same)
    return rated.select("doc_id", *MARGINS, "n_tokens", "probability", (draw < F.col("probability")).alias("sampled"))


def weigh_documents(
    docs: DataFrame,
    vocabulary: str,
    targets: Mapping[str, Mapping] | None = None,
    flatten: float = 0.7,
    keep: float = 0.7,
    max_local: int = 200_000,
) -> DataFrame:
    """Sampling probability of every document and whether it is sampled.

    Returns ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``,
    ``probability`` and ``sampled``.  ``targets`` maps a margin to the shares of
    its values; a margin without targets gets its own shares raised to
    ``flatten``, which evens them out.  Every value of a margin is a class of its
    own, and so are missing values.  Up to ``max_local`` combinations are raked in
    one process and more as a distributed table, with the same result.

    Where margins contradict each other, say because a topic is written in one
    language only, those with given targets are met and the others come near.

    ``keep`` is the share of tokens kept in all.  A hash of the id decides, so
    repeated rows are kept or left out together.  Null and empty texts have one
    token.  Other columns are ignored; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)

    @F.pandas_udf("n_tokens long, v binary")
    def profile(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(vocabulary)
        for texts in batches:
            tokens = (ids for at in range(0, len(texts), SLICE) for ids in encode(texts.iloc[at : at + SLICE]))
            both = [(len(ids) // 4 + 1, topic_vector(ids).astype("<f4").tobytes()) for ids in tokens]
            yield pd.DataFrame(both, columns=["n_tokens", "v"])

    shown = docs.select("doc_id", "source", "lang", profile("text").alias("p"))
    profiles = shown.select("doc_id", "source", "lang", "p.n_tokens", "p.v").checkpoint()
    model = fit_topics(profiles)

    @F.pandas_udf("int")
    def topic(vectors: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series(model.topics(read_vectors(vectors), langs), dtype="int32")

    rows = profiles.select("doc_id", "source", "lang", topic("v", "lang").alias("topic"), "n_tokens").checkpoint()

    named = rows.withColumns({f"_{m}": F.col(m).cast("string") for m in MARGINS})
    table = named.groupBy(*[F.col(f"_{m}").alias(m) for m in MARGINS]).agg(F.sum("n_tokens").cast("double").alias("n")).checkpoint()
    order = sorted(MARGINS, key=lambda m: m in (targets or {}))
    if table.count() > max_local:
        rates = rake_table(wanted_shares(table, order, targets or {}, flatten), keep)
        return drawn(named, rates.select(F.col("source").alias("s"), F.col("lang").alias("l"), F.col("topic").alias("t"), "probability"))
    cells = table.toPandas()
    if cells.empty:
        return rows.withColumns({"probability": F.lit(1.0), "sampled": F.lit(True)})

    codes, shares, totals = [], [], cells["n"].to_numpy("float64")
    for m in order:
        code, values = pd.factorize(cells[m].astype(object).where(cells[m].notna(), None), use_na_sentinel=False)
        share = np.bincount(code, totals) ** flatten
        if targets and m in targets:
            wanted = {str(k): v for k, v in targets[m].items()}
            share = np.array([wanted.get(v, 0.0) for v in values], "float64")
        codes.append(code)
        shares.append(share / share.sum())
    factors = np.maximum(rake(totals, codes, shares), 1e-12)
    cells["probability"] = sampling_rates(totals, factors, keep)
    rates = docs.sparkSession.createDataFrame(
        [(*[None if pd.isna(v) else str(v) for v in r[:3]], float(r[3])) for r in cells.drop(columns="n").itertuples(index=False)],
        "s string, l string, t string, probability double",
    )
    return drawn(named, F.broadcast(rates))


def sample_mixture(docs: DataFrame, vocabulary: str, **options) -> DataFrame:
    """The sampled documents only: ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``, ``probability``."""
    return weigh_documents(docs, vocabulary, **options).where("sampled").drop("sampled")
