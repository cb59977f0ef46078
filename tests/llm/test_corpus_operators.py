"""Each corpus operator against the library it follows or a brute-force version.

All texts, addresses and numbers below are invented for these tests.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gapwatch.llm import (
    components,
    decontamination,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_spans,
    simhash,
    tables,
    token_counts,
    url_filter,
    vocabulary,
    wavelet,
)
from gapwatch.llm.vocabulary import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, spans string, ids int, count int"

PASSAGE = (
    "The lamp stood near the open window. Nobody had lit it since the winter storms came over the hills. "
    "A bird had built its nest between the glass and the wick. Every morning it left for the lake and came back "
    "with small grey feathers. The keeper of the house wrote all of this down in a green book that he kept."
)
PROSE = "the river of the valley and a mill in the wood is that for it was on with he be by at have are this not"


def prose(seed, n):
    words = PROSE.split() + ["stone", "water", "harbour", "candle", "meadow", "quiet", "letter", "orchard"]
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    odd = ["a", "aa", " ", "  ", "\n", "\t", "é", "'s", "12", "ß漢", "<|endoftext|>", "😀", "the", "x,", "é."]
    texts = [None, "", " ", "\n\n", "a" * 4000, "1 " * 3000, PASSAGE, "Before. " + PASSAGE + " After.", prose(1, 90)]
    texts += [prose(1, 90) + " end", PASSAGE.upper(), "word " * 60]
    texts += ["".join(r.choices(odd, k=r.randrange(1, 12))) for _ in range(40)]
    out = [(i, t, "en", "a", len(t or ""), "own", 1, 2) for i, t in enumerate(texts)]
    return out + [out[6], out[6], (None, PASSAGE, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def raw(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_counts_equal_the_library(docs, rows, none, path, ids):
    got = token_counts.count_tokens(docs, path, limit=50).collect()
    want = [(r[0], len((r[1] or "").encode()), len(ids(r[1])), len(ids(r[1])) > 50) for r in rows]
    assert Counter(map(tuple, got)) == Counter(want)
    assert token_counts.count_tokens(none, path).count() == 0


@pytest.mark.parametrize("window", [1, 7, 16, 100])
def test_best_fit_places_every_token_once(window):
    r = random.Random(window)
    for _ in range(40):
        lengths = [r.choice([0, 1, r.randrange(3 * window + 2)]) for _ in range(r.randrange(40))]
        seen = Counter()
        for pieces in packing.best_fit(lengths, window):
            total = sum(p[2] for p in pieces)
            assert total == window or (total < window and total & (total - 1) == 0)
            seen.update((doc, i) for doc, start, n in pieces for i in range(start, start + n))
        assert seen == Counter((d, i) for d, n in enumerate(lengths) for i in range(n))


def test_packed_pieces_hold_the_documents(docs, rows, none, path, ids):
    pieces = packing.pack(docs, path, window=64).collect()
    assert sum(p.length for p in pieces) == sum(len(ids(r[1])) + 1 for r in rows)
    texts = {r[0]: r[1] for r in rows}
    for p in pieces:
        assert p.ids == raw((ids(texts.get(p.doc_id, PASSAGE)) + [1])[p.start : p.start + p.length])
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert ends[p.sequence_id] == p.offset
        ends[p.sequence_id] += p.length
    assert packing.pack(none, path).count() == 0


def test_wavelet_matrix_answers_like_the_sequence():
    r = random.Random(2)
    for size in (1, 9, 512, 3000):
        tokens = np.array(r.choices([0, 1, 5, 300, 50256], k=size), np.uint32)
        matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.build(tokens).to_bytes())
        assert (matrix.decode() == tokens).all()
        assert [matrix[i] for i in range(0, size, 5)] == tokens[::5].tolist()
        assert matrix.occurrences(5) == np.flatnonzero(tokens == 5).tolist()
        assert matrix.count(300, size // 3) == (tokens[size // 3 :] == 300).sum()
        assert matrix.count(7) == matrix.count(1 << 20) == 0


def test_shards_give_back_the_documents_in_order(spark, docs, rows, none, path, ids, scratch):
    wavelet.write_shards(docs, path, f"{scratch}/shards", shard_tokens=700)
    got = sorted(wavelet.read_documents(spark, f"{scratch}/shards").collect(), key=lambda d: d.start)
    assert Counter((d.doc_id, bytes(d.ids)) for d in got) == Counter((r[0], raw(ids(r[1]) + [0])) for r in rows)
    keys = [-1 if d.doc_id is None else d.doc_id for d in got]
    assert keys == sorted(keys)
    assert [d.start for d in got] == np.cumsum([0] + [len(d.ids) // 4 for d in got])[:-1].tolist()
    wavelet.write_shards(none, path, f"{scratch}/none")
    assert wavelet.read_documents(spark, f"{scratch}/none").count() == 0


def test_url_rules_and_reputation(spark):
    pages = [
        (1, "http://A.com/x?q", "allow", "com/"),
        (2, "https://www.example.com/en/1#t", "allow", "www.example.com/en/"),
        (3, "https://b.example.com/en/1", "block", "example.com/en/"),
        (4, "http://x.net/es/", "block", "net/es/"),
        (5, "http://a.com", "allow", None),
        (6, None, "allow", None),
        (7, "no scheme", "allow", None),
        (8, "http://bad.farm.org/1", "block", None),
        (9, "http://new.farm.org/1", "block", None),
        (10, "http://good.org/1", "allow", None),
        (10, "http://good.org/1", "allow", None),
    ]
    table = spark.createDataFrame([p[:2] for p in pages], "page_id long, url string")
    known = [("http://bad.farm.org/", False)] * 80 + [("http://odd.farm.org/", False)] * 80
    known += [("http://good.org/", True)] * 90 + [("http://fine.net/", True)] * 90 + [(None, True), ("http://good.org/", None)]
    outcomes = spark.createDataFrame(known, "url string, good boolean")
    got = url_filter.filter_urls(table, outcomes).collect()
    assert sorted((g.page_id, g.verdict, g.rule or "") for g in got) == sorted((p[0], p[2], p[3] or "") for p in pages)
    assert {g.page_id: (g.host, g.path) for g in got}[1] == ("a.com", "/x")
    assert {g.verdict for g in url_filter.filter_urls(table, outcomes.limit(0)).where("rule is null").collect()} == {"allow"}


def test_personal_data_spans(spark, docs, none):
    text = (
        "é mail a.b@c.example.org, d@e, 10.0.0.255 10.0.0.256 card 4111 1111 1111 1111 or 4111111111111112, "
        "+1 (555) 555-0100 IBAN GB82 WEST 1234 5698 7654 32 ssn 123-45-6789 and 123-45-6789"
    )
    table = spark.createDataFrame([(1, text), (2, "9" * 200_000), (3, "a." * 100_000), (4, None)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert found[1] == [
        ("email", "a.b@c.example.org"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 555-0100"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("ssn", "123-45-6789"),
        ("ssn", "123-45-6789"),
    ]
    assert found[2] == found[3] == found[4] == []
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    assert masked[1].startswith("é mail [EMAIL], d@e, [IP] 10.0.0.256 card [CARD] or") and masked[4] is None
    assert personal_data.mask_personal_data(docs).columns == docs.columns
    assert personal_data.find_personal_data(none).count() == 0


@pytest.mark.parametrize("after", ["", " Bank", " 2024", " BIC COBADEFF", ". Danke", " 1 2 3", " und"])
def test_account_numbers_end_where_their_country_says(spark, after):
    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"]
    texts = [f"Konto {n}{after}" for n in numbers]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: [t for t in r.spans if t.kind == "iban"] for r in personal_data.find_personal_data(table).collect()}
    assert [[texts[i][s.start : s.end] for s in found[i]] for i in range(len(texts))] == [[n] for n in numbers]
    masked = {r.text for r in personal_data.mask_personal_data(table).where("doc_id = 0").collect()}
    assert masked == {f"Konto [IBAN]{after}"}


def test_near_duplicate_groups(spark, docs, rows, none):
    got = simhash.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    prints = np.array([g.fingerprint for g in got], np.int64).view(np.uint64)
    for g, p in zip(got, prints):
        near = {g.fingerprint}
        while True:
            more = {h.fingerprint for h, q in zip(got, prints) if any((int(q) ^ (n % 2**64)).bit_count() <= 3 for n in near)}
            if more == near:
                break
            near = more
        assert g.component_id == min(h.doc_id for h in got if h.fingerprint in near and h.doc_id is not None)
    assert simhash.near_duplicate_groups(none).count() == 0


def test_index_finds_every_pair_within_three_bits(spark):
    r = random.Random(4)
    values = {r.getrandbits(64) for _ in range(60)}
    values |= {v ^ sum(1 << b for b in r.sample(range(64), r.randrange(1, 5))) for v in values for _ in range(3)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    pairs = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3)
    assert {tuple(p) for p in found.collect()} == pairs


def test_component_labels_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    labels = dict(map(tuple, components.component_labels(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert labels == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 120)}


def test_quality_statistics(docs, rows, none):
    def want(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        many = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if many[w] > 1 for j in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(repeated)

    # Plain prose makes up most of the language, as in a real corpus.
    usual = [(1000 + i, prose(i, 400).replace("mill", "mill.\n"), "en", "a", 1, "", 1, 1) for i in range(60)]
    got = quality_rules.judge_quality(docs.union(docs.sparkSession.createDataFrame(usual, SCHEMA))).collect()
    assert all(g.kept for g in got if (g.doc_id or 0) >= 1000)
    got = [g for g in got if (g.doc_id or 0) < 1000]
    assert Counter((g.doc_id, g.n_words, g.word_chars, g.n_repeat_words) for g in got) == Counter(
        (r[0], *want(r[1])) for r in rows
    )
    kept = {g.doc_id: g.kept for g in got}
    assert kept[6] and kept[8] and not kept[0] and not kept[11]
    assert quality_rules.judge_quality(none).count() == 0


def test_benchmark_items_are_found(spark, docs, none):
    items = spark.createDataFrame(
        [(1, PASSAGE), (2, prose(77, 40)), (3, "the"), (None, PASSAGE), (4, None), (5, " ".join(PASSAGE.split()[8:40]))],
        "item_id long, text string",
    )
    got = {r.doc_id: r.item_ids for r in decontamination.mark_items(docs, items).collect()}
    assert {d: i for d, i in got.items() if i} == {6: [1, 5], 7: [1, 5], 10: [1, 5], None: [1, 5]}
    assert decontamination.mark_items(none, items).count() == 0
    cut = spark.createDataFrame([(1, "so " + " ".join(PASSAGE.split()[5:-5]) + " then")], "doc_id long, text string")
    assert decontamination.mark_items(cut, items).first().item_ids == [1, 5]


def test_repeated_passages_are_removed_after_the_first(spark, docs, rows, none):
    got = repeated_spans.remove_repeated_spans(docs).collect()
    assert len(got) == len(rows)
    texts = {g.doc_id: g.text for g in got}
    assert texts[6] == PASSAGE and texts[0] is None and texts[8] == rows[8][1]
    assert "bird had built" not in texts[7] and texts[7].startswith("Before.")
    assert texts[None] == ""
    assert repeated_spans.remove_repeated_spans(none).count() == 0


def test_sentence_runs_cover_passages_of_over_fifty_words():
    r = random.Random(9)
    for _ in range(2000):
        sizes = [r.randrange(17) for _ in range(r.randrange(9))]
        runs = repeated_spans.spans(sizes, 3, 20)
        assert all(b - a >= 3 and sum(sizes[a:b]) >= 20 for a, b in runs)
        if sum(sizes) > 50:
            assert {i for a, b in runs for i in range(a, b)} == set(range(len(sizes)))
    text = "One two. Three!\n\n" + "w " * 50 + "\n \n"
    assert "".join(repeated_spans.sentences(text)[0]) == text


def test_passages_are_found_from_mid_sentence_to_mid_sentence():
    r = random.Random(11)
    for i in range(400):
        shared = [f"s{r.randrange(10**9)}" for _ in range(r.randrange(52, 90))]
        first, second = (
            " ".join([*(f"{side}{i}x{k}" for k in range(r.randrange(20))), *shared, *(f"{side}{i}y{k}" for k in range(r.randrange(20)))])
            for side in "ab"
        )
        known = {run[0] for run in repeated_spans.runs(repeated_spans.sentences(first)[1], 3, 20)}
        left = repeated_spans.without_repeats(second, known, 3, 20)[0].split()
        kept = [w in left for w in shared]
        assert not any(kept[13:-13])
        assert [w for w in left if w[0] == "b"] == [w for w in second.split() if w[0] == "b"]


def test_repeated_passages_without_spaces(spark):
    passage = "湖边的灯没有人点亮。一只鸟在玻璃旁边筑了巢！每天早上它飞到湖上去，带回灰色的羽毛。"
    texts = [passage, "今天下雨。" + passage + "明天天晴。", "今天下雨。"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {g.doc_id: g.text for g in repeated_spans.remove_repeated_spans(table).collect()}
    assert got == {0: passage, 1: "今天下雨。明天天晴。", 2: "今天下雨。"}


def test_classifier_on_held_out_documents(spark, none):
    r = random.Random(3)
    rows = []
    for i in range(600):
        text, good = prose(i, r.randrange(20, 80)), i % 3 > 0
        rows.append((i, text if good else text.replace(" ", " $% ", 12) + " grubbish", "en", "s", len(text), good))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, good boolean")
    labels = table.where("doc_id < 400").select("doc_id", "good")
    model = quality_classifier.train(table.drop("good"), labels)
    scored = quality_classifier.score_documents(table, model).where("doc_id >= 400").collect()
    assert np.mean([(s.quality >= 0.5) == s.good for s in scored]) > 0.95
    empty = quality_classifier.train(table.drop("good"), labels.limit(0))
    assert all(s.quality > 0.5 for s in quality_classifier.score_documents(table, empty).collect())
    assert quality_classifier.score_documents(none, model).count() == 0


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    import corpus_pipeline

    a, b, c, d, e = (prose(seed, 80) for seed in range(20, 25))
    rows = [(None, a), (None, b), (None, b), (None, c), (7, c), (3, d), (3, d), (3, e), (5, d)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.one_of_each_group(spark, table, "").collect()
    assert Counter(map(tuple, got)) == Counter([(None, a), (None, b), (7, c), (3, d), (3, e)])


def test_pipeline_on_the_smallest_tables(spark, sf_small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf_small).collect()
    kept = {p.doc_id for p in pieces}
    assert 0 < len(kept) < docs.count()
    assert all(zlib.crc32(p.ids) == p.ids_crc32 for p in pieces)


def test_ids_equal_the_library_beside_any_sign(path, ids):
    signs = map(chr, [*range(0x530), *range(0x2000, 0x2070), 0x4E00, 0x1F600])
    texts = [f"a{c} b{c}{c}1{c}'s {c}{c} {c}" for c in signs]
    r = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "the", "é", "'ll", ",", "<|endoftext|>", "\xa0", "’", "漢", "aaa", "\r"]
    texts += ["".join(r.choices(parts, k=r.randrange(30))) for _ in range(2000)]
    assert vocabulary.id_encoder(path)(texts) == [raw(ids(t)) for t in texts]


def test_slices_hold_every_row():
    batch = pa.record_batch({"text": [None, "a" * 3_000_000, "b", "", "c" * 1_999_999, "dd", None], "n": range(7)})
    parts = list(tables.slices(batch))
    assert [n for rows, _ in parts for n in rows.column("n").to_pylist()] == list(range(7))
    assert [t for _, texts in parts for t in texts] == [t or "" for t in batch.column("text").to_pylist()]
    assert [len(texts) for _, texts in tables.slices(pa.record_batch({"text": [None, ""]}))] == [2]
