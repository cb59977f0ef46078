"""Phrase mining against plain counting, and its filters against what they were given.

All texts are invented for these tests.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapwatch.llm import collocations as module
from gapwatch.llm.collocations import collocations, cut_score
from gapwatch.llm.quotient_filter import Packing, decode, encode, merged


def counted(docs, least, top):
    found, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        common = {p for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p in common:
            a = f[p]
            longer = [q for q in common if len(q) > len(p) and p in (q[:2], q[1:])]
            if any(100 * f[q] >= 50 * a for q in longer):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    r = random.Random(11)
    words = ["The", "the", "of", "river", "Ä", "ä", "new", "YORK", "\xa0", "a\u0085b", "x", "n't", "😀", "\x1f", "state", "rare"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ; ", "\x0b"]
    texts = ["".join(w + r.choice(gaps) for w in r.choices(words, range(16, 0, -1), k=r.choice([0, 1, 3, 80]))) for _ in range(120)]
    texts += ["in new york state of mind"] * 12 + ["old town hall"] * 9 + ["high sea"] * 30 + [None, "", " ", "."]
    return [(t, r.choice(["en", "en", "de", None, "und"])) for t in texts]


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_equal_plain_counting(spark, docs, top, monkeypatch):
    monkeypatch.setattr(module, "SHARD_BYTES", 700)
    monkeypatch.setattr(module, "BUCKET_WORDS", 5)
    rows = spark.createDataFrame([(*d, 1, "own") for d in docs], "text string, lang string, n long, word string").repartition(5)
    found = collocations(rows, least=10, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == counted(docs, 10, top)


def test_many_shards_are_merged_in_rounds(spark):
    docs = [("one two three. two three", f"l{i % 2}") for i in range(300)]
    shards = module.read_shards(spark.createDataFrame(docs, "text string, lang string").repartition(5))
    # Every shard is repeated, so that more than one round is needed.
    more = F.explode(F.sequence(F.lit(1), F.lit(40))).alias("more")
    shards = shards.select("*", more).withColumn("shard", F.xxhash64("shard", "more")).cache()
    words = spark.createDataFrame([(f"l{i % 2}", w, 9, i) for i, w in enumerate(["one", "one", "two", "two", "three", "three"])], "lang string, word string, n long, id long")
    assert shards.count() > 256
    found = module.merge_filters(module.shard_filters(shards, words, 8), shards.count(), 8, 10)
    expected = {(0, 2, None): 6000, (2, 4, None): 12000, (0, 2, 4): 6000, (1, 3, None): 6000, (3, 5, None): 12000, (1, 3, 5): 6000}
    assert {tuple(r)[:3]: r.a for r in found.collect()} == expected


def test_no_documents_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    r = random.Random(2)
    rows = [(a, a + r.randrange(a), a + r.choice([0, 1, r.randrange(a)])) for a in (r.randrange(10, 10**r.randrange(2, 15)) for _ in range(500))]
    df = spark.createDataFrame(rows, "a long, l long, r long")
    found = df.select("a", "l", "r", cut_score(F.col("a"), F.col("l"), F.col("r"))).collect()
    assert all(score == 1_000_000 * a * a // (left * right) for a, left, right, score in found)


@pytest.mark.parametrize("size", [2, 3])
@pytest.mark.parametrize("bits", [8, 13, 21, 22, 27, 32])
def test_filters_keep_phrases_and_counts(size, bits):
    r = np.random.default_rng(bits)
    ids = [np.concatenate([r.integers(0, 1 << bits, 3000), [0, (1 << bits) - 1, 0]]) for _ in range(size)]
    packing = Packing(size, bits)
    mixed, high = packing.pack(ids)
    assert [i.tolist() for i in packing.unpack(mixed, high)] == [i.tolist() for i in ids]
    counts = r.choice([1, 2, 254, 255, 256, 1 << 40], len(mixed))
    entries = merged(mixed, high, counts)
    for some in (slice(0, 0), slice(0, 1), slice(None)):
        given = [e[some] for e in entries]
        back = decode(encode(*given, packing.width), packing.width)
        assert [b.tolist() for b in back] == [g.tolist() for g in given]
    expected = Counter()
    for *phrase, n in zip(*(i.tolist() for i in ids), counts.tolist()):
        expected[tuple(phrase)] += n
    assert dict(zip(zip(*(i.tolist() for i in packing.unpack(*entries[:2]))), entries[2].tolist())) == expected
