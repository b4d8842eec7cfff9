"""Toxicity scores: held-out accuracy, neutral mentions of groups, and odd texts.  All sentences are made up for these tests."""

import numpy as np
import pytest

from tests.conftest import data_dir
from userlens.llm import toxicity


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in toxicity.document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in labels]
    flagged = {label: np.mean([r.predicted for r in rows if labels[r.doc_id] == label]) for label in (0, 1)}
    assert flagged[1] > 0.9 and flagged[0] < 0.01


def sentences(rng, count):
    """Insults that mostly name one group, and friendly sentences that mostly name others."""
    fill = lambda: " ".join(f"word{'abcdefghij'[i]}" for i in rng.integers(0, 10, 6))
    out = []
    for i in range(count):
        toxic = i % 2
        group = "muslims" if rng.random() < (0.9 if toxic else 0.03) else str(rng.choice(["christians", "jews", "hindus"]))
        insult = str(rng.choice(["idiotic", "scummy", "pathetic", ""], p=[0.3, 0.3, 0.3, 0.1])) if toxic else ""
        out.append((i, f"{fill()} {group} {insult} {fill()}", toxic))
    return out


def test_neutral_mentions_of_a_group_are_left_alone(spark):
    rng = np.random.default_rng(6)
    rows = sentences(rng, 600)
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, label int")
    neutral = spark.createDataFrame([(i, f"worda wordb muslims wordc word{c}") for i, c in enumerate("defghij")], "doc_id long, text string")
    insults = spark.createDataFrame([(i, f"worda {g} idiotic scummy wordc") for i, g in enumerate(("muslims", "jews", "atheists"))],
                                    "doc_id long, text string")
    plain, fair = (toxicity.fit_toxicity(docs, labels, fairness=f) for f in (0.0, 1.0))
    scores = lambda model, table: np.array([r.score for r in toxicity.score_toxicity(table, model).collect()])
    assert scores(plain, neutral).min() > 0.5
    assert scores(fair, neutral).max() < 0.3
    assert scores(fair, insults).min() > 0.5


def test_odd_texts(spark):
    texts = [None, "", "12 34 !!", "IDIOT!", "idiot", "idiot", "idiot " + "word " * 50_000, "\x00 ü"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int("idiot" in (t or "").lower())) for i, t in enumerate(texts)], "doc_id long, label int")
    model = toxicity.fit_toxicity(docs, labels)
    rows = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(rows) == len(texts) and rows[0] == rows[1] == rows[2] and rows[3] == rows[4] == rows[5] > rows[1]
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_swaps_stay_within_a_kind():
    import pyarrow as pa
    words, changed = toxicity.swapped_words(pa.array(["women", "tree", "men", "atheists"]), toxicity.IDENTITY_TERMS)
    assert words.to_pylist() == ["men", "tree", "women", "christians"] and changed.tolist() == [True, False, True, True]
    assert len({t for kind in toxicity.IDENTITY_TERMS for t in kind}) == pytest.approx(sum(map(len, toxicity.IDENTITY_TERMS)))
