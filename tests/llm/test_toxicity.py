import numpy as np

from ledgerlens.llm.toxicity import fit_ordinal, toxicity_grades
from tests.llm.conftest import prose


def made_up(spark, n: int):
    """Invented texts: every fifth holds one of some invented insults."""
    insults = ["blargface", "blargish", "zonkhead", "zonk"]
    rows = []
    for i in range(n):
        words = prose(i, 80).split(" ")
        if i % 5 == 0:
            words[i % 70] = words[(i + 9) % 70] = insults[i // 5 % 4]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, severity int")


def test_held_out_texts_are_told_apart(spark):
    docs = made_up(spark, 600)
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "severity AS toxic")
    rows = [r for r in toxicity_grades(docs, labels).collect() if r.doc_id >= 300]
    assert np.mean([r.toxic == (r.doc_id % 5 == 0) for r in rows]) > 0.98
    assert all(0 <= r.p_toxic <= r.severity <= 2 for r in rows)


def test_thresholds_share_weights():
    pick = np.random.default_rng(1)
    x = pick.normal(size=(20_000, 3)).astype(np.float32)
    score = x @ np.array([2.0, -1.0, 0.0]) + pick.logistic(size=20_000)
    weights, cuts = fit_ordinal(x, (score > -1).astype(int) + (score > 2), np.ones(20_000))
    assert np.allclose(weights, [2, -1, 0], atol=0.1) and np.allclose(cuts, [-1, 2], atol=0.1)


def test_odd_rows_and_missing_labels(spark, odd_rows, no_docs, docs):
    none = spark.createDataFrame([(None, None), (1, None)], "doc_id long, toxic int")
    assert {r.toxic for r in toxicity_grades(odd_rows, none).collect()} == {False}
    both = spark.createDataFrame([(20, 1), (20, 1), (71, 0), (999, 0)], "doc_id long, toxic int")
    assert toxicity_grades(docs, both).count() == docs.count()
    assert toxicity_grades(no_docs, both).count() == 0
