"""The audit of filter orders against a run of every order, one row at a time.

All texts are invented for these tests.
"""

import random
import re
from itertools import permutations

import pytest

from gapwatch.llm.filter_audit import audit_orders, document_filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ORDERS = ["".join(p) for p in permutations("ABCDE")]


def failures(docs):
    """The filters that each document fails, from its whole text."""
    out = []
    for key, text, _ in docs:
        text = text or ""
        words = WORD.findall(text)
        failed = set()
        if len(words) < 50:
            failed.add("A")
        if 100 * len(set(words)) < 65 * len(words):
            failed.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
            failed.add("C")
        if re.search(r"[#$%&*|]", text):
            failed.add("D")
        if any(k is not None and key is not None and k < key and (t or "") == text for k, t, _ in docs):
            failed.add("E")
        out.append(failed)
    return out


def replayed(docs, labels):
    """Every order applied filter by filter."""
    failed, out = failures(docs), {}
    for part in {s or "" for _, _, s in docs}:
        rows = [(k, f) for (k, _, s), f in zip(docs, failed) if (s or "") == part]
        share = dict.fromkeys("ABCDE", 0)
        steps = {}
        for order in ORDERS:
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                share[name] += len(gone)
                steps[order, step] = (
                    len(left), len(gone), sum(name in f for _, f in rows) - len(gone), sum(f == {name} for _, f in rows),
                    sum(labels.get(k, (0, 0))[0] == 1 for k, _ in gone), sum(labels.get(k, (0, 0))[1] == 1 for k, _ in gone),
                )
        out |= {(part, order, step): (*row, share[order[step - 1]]) for (order, step), row in steps.items()}
    return out


def as_dict(df):
    return {(r[0], r[1], r[2]): tuple(r[3:]) for r in df.collect()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    r = random.Random(3)
    words = [f"w{i}" for i in range(90)] + ["Ä", " ", "Cap", "LOUD", "a|b", "#", "x\ty", "é\x0bz"]
    texts = [None, "", " ", "\n\t ", "#", "A"] + [" ".join(r.choices(words[: r.choice([20, 98])], k=r.choice([5, 49, 50, 80]))) for _ in range(25)]
    docs = [(i, r.choice(texts), r.choice(["a", "b", None, ""])) for i in range(0, 160, 2)]
    docs += [(None, texts[8], "a"), docs[5], (7, " " + texts[9] + "\r\n", "ü")]
    labels = {i: (r.choice([0, 1]), r.choice([0, 1, None])) for i in range(0, 160, 3)}
    folder = str(tmp_path_factory.mktemp("audit"))
    # An extra column with the name of a filter must not disturb it.
    spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, source string, A string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs, labels


def test_every_step_equals_a_replay(spark, tables):
    folder, docs, labels = tables
    found = document_filter_audit(spark, folder)
    assert found.columns[:3] == ["part", "filter_order", "step"]
    assert as_dict(found) == replayed(docs, labels)


def test_no_rows_give_no_steps(spark):
    none = spark.createDataFrame([], "part string, A boolean, B boolean, good boolean")
    assert audit_orders(none, ["A", "B"], ["good"]).count() == 0


def test_nulls_count_as_passed(spark):
    rows = spark.createDataFrame([(None, None, True, True), ("", True, True, None)], "part string, A boolean, B boolean, good boolean")
    found = as_dict(audit_orders(rows, ["A", "B"], ["good"]))
    assert found["", "AB", 1] == (1, 1, 0, 0, 0, 1)
    assert found["", "AB", 2] == (0, 1, 1, 1, 1, 3)
