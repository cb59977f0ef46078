"""Phrases whose words occur together more often than apart, per language.

Texts are cut into shards of a few megabytes.  Common words get numbers, and
each shard counts its phrases of two and three numbered words in counting
quotient filters.  Filters of different shards are merged in rounds: a round
deals every filter out by the next bits of its phrases and merges what meets,
so that no filter grows beyond the size of a shard.  A phrase of a rare word is
itself rare, so nothing is lost by numbering common words only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwatch.llm.quotient_filter import FAN_BITS, Packing, decode, encode, merged
from gapwatch.llm.tables import read, saved

#: Bytes of text of one language in a shard, and of all languages that a task holds.
SHARD_BYTES, HELD_BYTES = 8 << 20, 24 << 20

#: Words that are numbered together.
BUCKET_WORDS = 200_000

SIZES = (2, 3)

SHARD_SCHEMA = "shard long, lang string, words array<string>, counts array<long>, codes binary"

FILTER_SCHEMA = (
    "size int, place long, part long, entries int, runs binary, remainders binary, high binary, counts binary"
)

#: Bytes as phrases see them: a line feed ends a piece, a space a word.
_BYTES = bytearray(range(256))
_BYTES[ord("A") : ord("Z") + 1] = b"abcdefghijklmnopqrstuvwxyz"
for _mark in b".,;:!?\x0b\x0c\r":
    _BYTES[_mark] = 10
_BYTES[9] = 32
_BYTES = bytes(_BYTES)


def shard_words(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Different words of some texts, their counts, and all texts as codes.

    Code 0 ends a piece; code i is the i-th word.
    """
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[b"\n"], numbers[b""]
    tokens = b"\n".join(texts).translate(_BYTES).replace(b"\n", b" \n ").split(b" ")
    codes = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    codes = codes[codes != 1]
    codes[codes > 1] -= 1
    words = list(numbers)[2:]
    return words, np.bincount(codes, minlength=len(words) + 1)[1:], codes.astype(np.min_scalar_type(len(words)))


def read_shards(docs: DataFrame) -> DataFrame:
    """The words of each shard and its texts as codes; see ``shard_words``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, list[bytes]] = defaultdict(list)
        size: defaultdict[str, int] = defaultdict(int)

        def shard(lang: str) -> pa.RecordBatch:
            words, counts, codes = shard_words(held.pop(lang))
            del size[lang]
            columns = [[lang], [[w.decode() for w in words]], [counts], [codes.tobytes()]]
            types = [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "words", "counts", "codes"])

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                lang, text = lang.as_py(), text.as_py()
                held[lang].append(text)
                size[lang] += len(text) + 1
                if size[lang] > SHARD_BYTES:
                    yield shard(lang)
                elif sum(size.values()) > HELD_BYTES:
                    yield shard(max(size, key=size.get))
        yield from map(shard, list(held))

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    shards = texts.mapInArrow(run, SHARD_SCHEMA.removeprefix("shard long, "))
    return saved(shards.select(F.monotonically_increasing_id().alias("shard"), "*"), "phrase-shards")


def numbered(words: DataFrame) -> tuple[DataFrame, int]:
    """The words with an ``id`` each, and the number of bits that hold any id.

    Ids are dealt out within buckets, so no task sees all words.
    """
    buckets = max(1, -(-words.count() // BUCKET_WORDS))
    within = Window.partitionBy("_bucket").orderBy("lang", "word")
    ids = saved(
        words.withColumn("_bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(buckets)))
        .withColumn("id", (F.row_number().over(within) - 1) * F.lit(buckets).cast("long") + F.col("_bucket"))
        .drop("_bucket"),
        "phrase-words",
    )
    most = ids.agg(F.max("id")).first()[0] or 0
    # Two bytes at least, so that there are bits to deal filters out by.
    return ids, max(2 * FAN_BITS, int(most).bit_length())


def _dealt(size: int, place: int, part: int, entries: tuple, width: int) -> Iterator[dict]:
    """Filters of ordered phrases, one for each value of their next bits."""
    mixed, high, counts = entries
    lead = mixed >> np.uint64(width - FAN_BITS)
    cuts = np.searchsorted(lead, np.arange((1 << FAN_BITS) + 1, dtype=np.uint64))
    rest = mixed & np.uint64((1 << (width - FAN_BITS)) - 1)
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        at = slice(cuts[i], cuts[i + 1])
        found = encode(rest[at], high[at], counts[at], width - FAN_BITS)
        yield {"size": size, "place": place, "part": part << FAN_BITS | i, **found}


def _filters_table(rows: list[dict]) -> pa.Table:
    binary = dict.fromkeys(["runs", "remainders", "high", "counts"], pa.binary())
    types = {"size": pa.int32(), "place": pa.int64(), "part": pa.int64(), "entries": pa.int32(), **binary}
    return pa.table({n: pa.array([r[n] for r in rows], t) for n, t in types.items()})


def shard_filters(shards: DataFrame, words: DataFrame, bits: int) -> DataFrame:
    """Counting filters of every shard's phrases, dealt out by their first bits."""
    local = shards.select("shard", "lang", F.posexplode("words").alias("at", "word"))
    known = local.join(words.select("lang", "word", "id"), ["lang", "word"]).groupBy("shard").agg(
        F.collect_list("at").alias("at"), F.collect_list("id").alias("ids")
    )
    coded = shards.select("shard", F.size("words").alias("n_words"), "codes").join(known, "shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shard, n_words, codes, at, known_ids = (c[i] for c in batch.columns)
                ids = np.full(n_words.as_py() + 1, -1, np.int64)
                ids[at.values.to_numpy(zero_copy_only=False) + 1] = known_ids.values.to_numpy(zero_copy_only=False)
                ids = ids[np.frombuffer(codes.as_buffer(), np.min_scalar_type(n_words.as_py()))]
                for size in SIZES:
                    parts = [ids[k : len(ids) - size + 1 + k] for k in range(size)]
                    whole = np.logical_and.reduce([p >= 0 for p in parts])
                    packing = Packing(size, bits)
                    mixed, high = packing.pack([p[whole] for p in parts])
                    entries = merged(mixed, high, np.ones(len(mixed), np.int64))
                    yield from _filters_table(list(_dealt(size, shard.as_py(), 0, entries, packing.width))).to_batches()

    return coded.select("shard", "n_words", "codes", "at", "ids").mapInArrow(run, FILTER_SCHEMA)


def _merger(used: int, last: bool, bits: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """Merges the filters of one place and part, whose first ``used`` bits agree."""

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        size, place, part = rows[0]["size"], rows[0]["place"], rows[0]["part"]
        packing = Packing(size, bits)
        width = packing.width - used
        entries = merged(*map(np.concatenate, zip(*(decode(row, width) for row in rows))))
        if not last:
            return _filters_table(list(_dealt(size, place, part, entries, width)))
        common = entries[2] >= least
        mixed, high, counts = (column[common] for column in entries)
        ids = packing.unpack(mixed | np.uint64(part << width), high)
        third = pa.array(ids[2]) if size == 3 else pa.nulls(len(counts), pa.int64())
        return pa.table({"w1": ids[0], "w2": ids[1], "w3": third, "a": counts})

    return merge


def merge_filters(filters: DataFrame, shards: int, bits: int, least: int) -> DataFrame:
    """Phrases found ``least`` times or more in all shards: w1, w2, w3 and a.

    Each round merges the filters of about 256 places, so the number of rounds
    grows with the logarithm of the shards.
    """
    places, used = shards, FAN_BITS
    while True:
        places = max(1, -(-places >> FAN_BITS))
        groups = filters.withColumn("place", F.pmod(F.xxhash64("place"), F.lit(places))).groupBy("size", "place", "part")
        if places == 1:
            phrases = groups.applyInArrow(_merger(used, True, bits, least), "w1 long, w2 long, w3 long, a long")
            return saved(phrases, "common-phrases")
        filters = saved(groups.applyInArrow(_merger(used, False, bits, least), FILTER_SCHEMA), "phrase-filters")
        used += FAN_BITS


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact beyond 64 bits."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Common phrases with their weakest cut, without those that a longer one explains."""
    pairs = phrases.where("w3 is null").select("w1", "w2", "a")
    triples = phrases.where("w3 is not null")

    def word(i: int) -> DataFrame:
        return words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("n").alias(f"f{i}"), *(["lang"] if i == 1 else []))

    # A pair inside a common triple, with the count of the most common such triple.
    inside = triples.select(F.inline(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))), "a")
    longer = inside.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    kept = pairs.join(longer, ["w1", "w2"], "left").where("longer is null or 100 * longer < 50 * a")
    two = kept.join(word(1), "w1").join(word(2), "w2").select(
        "lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a",
        F.struct(cut_score(F.col("a"), F.col("f1"), F.col("f2")).alias("score"), F.lit(1).alias("k"), F.col("f1").alias("l"), F.col("f2").alias("r")).alias("cut"),
    )
    three = (
        triples.join(pairs.withColumnRenamed("a", "f12"), ["w1", "w2"])
        .join(pairs.toDF("w2", "w3", "f23"), ["w2", "w3"])
        .join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
    )
    cuts = [
        F.struct(cut_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
        for k, left, right in ((1, "f1", "f23"), (2, "f12", "f3"))
    ]
    three = three.select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", F.least(*cuts).alias("cut"))
    return two.unionByName(three).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, ranked from 1.

    One language may hold most phrases, so each is cut down part by part first;
    a task of the later steps reads at most 32 times ``top`` phrases.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    spread = F.xxhash64("phrase")
    for parts in (1024, 32, 1):
        window = Window.partitionBy("lang", F.pmod(spread, F.lit(parts))).orderBy(*order)
        phrases = phrases.withColumn("rank", F.row_number().over(window).cast("long")).where(F.col("rank") <= top)
    return phrases


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words for each ``lang`` of ``docs``.

    A-Z are lower-cased.  The marks ``.,;:!?`` and line ends part a text into
    pieces, spaces and tabs part those into words, and a phrase lies within one
    piece.  Phrases found fewer than ``least`` times are left out, and so are
    those that a longer common phrase holds in half their places or more.  A phrase
    scores ``1000000 * a * a / (l * r)``, where a, l and r count the phrase and the
    two sides of its weakest cut; ``n`` counts all words of the language.

    Null texts are empty and a null language is ``und``.  Repeated rows count each
    time.  No documents give no phrases; other columns are ignored.
    """
    shards = read_shards(docs)
    counted = shards.select("lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("n"))))
    words = saved(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    common, bits = numbered(words.where(F.col("n") >= least))
    phrases = merge_filters(shard_filters(shards, common, bits), shards.count(), bits, least)
    best = top_phrases(scored(phrases, common), top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read(spark, folder, "documents"))
