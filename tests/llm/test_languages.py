"""Language identification on held-out documents, and its kernel against plain sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import languages
from quayside.llm.jobs import held_out


def plain_sequences(text):
    data = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in f" {text.lower()} ".encode())
    return {data[i : i + n] for n in range(1, 6) for i in range(len(data) - n + 1)}


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_presence_is_the_kernel_of_shared_sequences(monkeypatch, block):
    monkeypatch.setattr(languages, "BLOCK", block)
    texts = ["Das Haus, 3 Häuser", "das HAUS", "la maison", "…", "a"]
    size = 1 << languages.HASH_BITS
    held = languages.SequenceTable(np.arange(size), size).presence(texts)
    sets = [plain_sequences(t) for t in texts]
    kernel = [[len(a & b) / np.sqrt(len(a) * len(b)) for b in sets] for a in sets]
    assert np.allclose(held @ held.T, kernel, atol=1e-4)


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    kept = held_out(folds=4, fold=2)
    found = languages.identify_languages(docs.where(kept), docs.where(~kept))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[0] > 0.99 and right[1] > 2000


def test_odd_rows(spark):
    # Made-up rows: missing id, text and language, no letters, other scripts, a very long text, a repeated row.
    taught = [(i, t * 3, lang) for i in range(20) for t, lang in [(f"the cat and the dog {i} ", "en"), (f"der Hund und die Katze {i} ", "de")]]
    taught += [(None, "und der Hund", "de"), (50, None, "en"), (51, "the dog", None)]
    asked = [(None, "the dog and the cat"), (1, None), (2, ""), (3, "12 – 34 …"), (4, "die Katze " * 100_000), (5, "猫と犬"), (5, "猫と犬")]
    labelled = spark.createDataFrame(taught, "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(*r, 0) for r in asked], "doc_id long, text string, score int")
    rows = languages.identify_languages(docs, labelled).collect()
    got = {r.doc_id: r.lang_pred for r in rows}
    assert len(rows) == len(asked) and all(0 <= r.score <= 1 for r in rows)
    assert got.pop(5) in ("en", "de") and got == {None: "en", 1: "und", 2: "und", 3: "und", 4: "de"}
    assert {r.lang_pred for r in languages.identify_languages(docs, labelled.limit(0)).collect()} == {"und"}
    assert languages.identify_languages(docs.limit(0), labelled).count() == 0
