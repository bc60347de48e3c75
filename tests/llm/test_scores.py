"""Quality and toxicity models on held-out labels, and their parts against plain versions."""

import numpy as np
import pytest

from quayside.llm import quality, toxicity
from quayside.llm.jobs import held_out

#: Made-up rows: missing values, text without words, a very long text, a repeated row.
ODD = [(None, "a b", 5.0), (1, None, None), (2, "", 0.1), (3, " \n ", 0.1), (4, "word " * 50_000, 0.1), (4, "word " * 50_000, 0.1)]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels")]


def test_quality_on_held_out_labels(spark, tables):
    docs, labels = tables
    scored = quality.score_documents(docs, labels.where(~held_out()))
    rows = scored.join(labels.where(held_out()), "doc_id").select("score", "quality", "predicted").collect()
    good, bad = [[r.score for r in rows if r.quality == y] for y in (1, 0)]
    ahead = np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])
    assert ahead > 0.98 and np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_toxicity_on_held_out_labels(spark, tables):
    docs, labels = tables
    graded = toxicity.grade_documents(docs, labels.where(~held_out())).withColumnRenamed("toxic", "said")
    rows = graded.join(labels.where(held_out()), "doc_id").select("said", "toxic", "severity", "expected_severity").collect()
    caught = np.mean([r.said for r in rows if r.toxic == 1])
    accused = np.mean([r.said for r in rows if r.toxic == 0])
    assert caught > 0.85 and accused < 0.01
    assert all(0 <= r.expected_severity <= 3 and r.severity == round(r.expected_severity) for r in rows)


@pytest.mark.parametrize("operator, column", [(quality.score_documents, "score"), (toxicity.grade_documents, "expected_severity")])
def test_odd_rows(spark, tables, operator, column):
    _, labels = tables
    odd = spark.createDataFrame(ODD, f"doc_id long, text string, {column} double")
    marked = spark.createDataFrame([(2, 1, 1), (4, 0, 0), (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    for given in (marked, marked.limit(0)):
        rows = operator(odd, given).collect()
        assert len(rows) == len(ODD) and all(r[column] is not None and 0 <= r[column] <= 3 for r in rows)
        assert len({r[column] for r in rows if r.doc_id == 4}) == 1
        assert operator(odd.limit(0), given).count() == 0


def test_isotonic_is_the_nearest_non_decreasing_sequence():
    assert quality.isotonic(np.array([1, 3, 2, 2, 5.0]), np.ones(5)).tolist() == pytest.approx([1, 7 / 3, 7 / 3, 7 / 3, 5])
    assert quality.isotonic(np.array([4, 1.0]), np.array([1, 3.0])).tolist() == [1.75, 1.75]


def test_ordinal_fit_orders_grades():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, (600, 6)).astype(float)
    grades = np.clip(x[:, :3].sum(axis=1), 0, 3).astype(int)
    weights, thresholds = toxicity.fit_ordinal(x, grades, np.ones(600))
    assert (np.diff(thresholds) > 0).all() and weights[:3].min() > 5 * np.abs(weights[3:]).max()
    assert ((x @ weights)[:, None] > thresholds).sum(axis=1).tolist() == grades.tolist()
