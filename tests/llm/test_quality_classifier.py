"""Co-training: what the views learn from unlabelled documents, and odd rows."""

import math
import random
from collections import Counter

import numpy as np

from gapwatch.llm import quality_classifier as module

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_counts_of_pseudo_labelled_documents(spark):
    r = random.Random(1)
    width = [6, 3]
    rows = [tuple(sorted(r.sample(range(w), r.randrange(w))) for w in width) for _ in range(3000)]
    weights = [np.array([r.uniform(-3, 3) for _ in range(w + 1)]) for w in width]
    features = spark.createDataFrame(rows, ", ".join(f"{v} array<int>" for v in module.VIEWS)).repartition(5)
    expected = [(Counter(), Counter()), (Counter(), Counter())]
    for row in rows:
        for teacher, learner in ((0, 1), (1, 0)):
            p = 1 / (1 + math.exp(-weights[teacher][-1] - sum(weights[teacher][f] for f in row[teacher])))
            if p > 0.9 or p < 0.1:
                held = [*row[learner], width[learner]]
                expected[learner][0].update(held)
                expected[learner][1].update(held if p > 0.5 else [])
    got = module.taught_counts(features, weights, 0.9)
    for view, counts in enumerate(expected):
        assert [[c[f] for f in range(width[view] + 1)] for c in counts] == got[view].tolist()
    assert [t.sum() for t in module.taught_counts(features.limit(0), weights, 0.9)] == [0, 0]


def test_a_view_learns_from_what_the_other_is_sure_about(spark):
    """The source tells good from bad; words that are rare among the labels are learnt through it."""
    r = random.Random(2)
    rows = []
    for i in range(3000):
        good = i % 2
        marked = r.random() < (0.15 if i < 400 else 0.5)
        words = r.choices("one two three four five six seven".split(), k=12) + [("fine" if good else "awful")] * marked
        rows.append((i, " ".join(words), "en", "library" if good else "farm", 50))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, bool(i % 2)) for i in range(400)], "doc_id long, good boolean")
    alone = module.train(docs, labels, module.Limits(rounds=0))
    taught = module.train(docs, labels)
    assert taught.text["fine"] - taught.text["awful"] > alone.text["fine"] - alone.text["awful"] > 0


def test_odd_rows(spark):
    rows = [(i, "plain words of a page" if i % 3 else "bad $% bad $% words", "en", "web", 20) for i in range(200)]
    odd = [(None, None, None, None, None), (None, "bad $% bad", "en", None, 3), (300, "", "", "", 0), (300, "", "", "", 0)]
    docs = spark.createDataFrame(rows + odd + rows[:50], SCHEMA).selectExpr("*", "'x' as Quality", "1 as good")
    labels = [(i, i % 3 > 0) for i in range(150)] + [(None, True), (7, None), (1, True), (9999, False)]
    model = module.train(docs, spark.createDataFrame(labels, "doc_id long, good boolean"))
    scored = module.score_documents(docs, model)
    assert scored.columns == [*SCHEMA.replace(",", "").split()[::2], "good", "quality"]
    got = scored.collect()
    assert len(got) == 254 and all(0 <= g.quality <= 1 for g in got)
    assert all((g.quality >= 0.5) == (g.doc_id % 3 > 0) for g in got if g.doc_id is not None and g.doc_id < 200)
    # Labels of one kind say nothing: all documents are kept.
    same = module.train(docs, spark.createDataFrame([(i, False) for i in range(150)], "doc_id long, good boolean"))
    assert all(g.quality > 0.5 for g in module.score_documents(docs, same).collect())
