"""Document quality by co-training a text view and a metadata view.

Each view is a logistic regression over the presence of features: words and
measures of style for the text; language, source and length for the metadata.
In every round each view labels the unlabelled documents it is sure about, and
the other view learns from them.  The two are calibrated and combined on
labelled documents that neither was trained on, and score the whole corpus.

All unlabelled documents take part.  What a view learns from them is how often
each feature occurs in good and in bad ones; Spark counts that, once a round.
The counts say how telling a feature is, and scale it in a regression on the
labelled documents.  Only these are bounded, by ``Limits``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwatch.llm.tables import read, saved, slices

SYMBOLS = "#*$%&|<>"
MARKS = ".,;:!?\"'()[]" + SYMBOLS

#: Letters of a word's beginning, which inflected and compound words share.
BEGINNING = 5


@dataclass(frozen=True)
class Limits:
    """Bounds of what is fitted on: labelled documents, and the features that
    occur in enough of them."""

    labelled: int = 6000
    least_documents: int = 10
    rounds: int = 3
    confidence: float = 0.97


def text_features(text: str) -> set[str]:
    """Words without their marks, beginnings of long words, and steps of style."""
    words = text.split()
    found = {w.strip(MARKS) for w in set(text.lower().split())}
    found.update([w[:BEGINNING] + "-" for w in found if len(w) > BEGINNING])
    n = max(1, len(words))
    style = {
        "symbols": sum(map(text.count, SYMBOLS)) / n,
        "capitals": sum(map(str.isupper, words)) / n,
        "repeats": sum(a == b for a, b in zip(words, words[1:])) / n,
        "marks": text.count("!") / n,
    }
    found.update(f"\t{name} over {step}" for name, v in style.items() for step in (0.05, 0.1, 0.2, 0.4) if v > step)
    return found


def metadata_features(lang: str | None, source: str | None, n_chars: int | None) -> set[str]:
    size = "none" if n_chars is None else str(max(0, n_chars).bit_length())
    return {f"lang {lang}", f"source {source}", f"size {size}"}


class Presence:
    """Rows of feature numbers as flat arrays, for sums over rows and features."""

    def __init__(self, found: pa.Array, width: int):
        self.width, self.count = width, len(found)
        self.columns = found.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        self.rows = np.repeat(np.arange(len(found)), pc.list_value_length(found).to_numpy(zero_copy_only=False))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.count) + weights[-1]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(self.columns, values[self.rows], self.width), values.sum())


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
    """How telling each feature is: the log of its share of good documents over
    its share of bad ones, from the documents that hold it and the good ones of
    these.  The last entries count all documents.

    Features whose share of good documents is near the average are worth 0, so
    that the many rare words of long texts add no noise.
    """
    share = good[-1] / max(rows[-1], 1e-9)
    far = np.abs(good - rows * share) > 4 * np.sqrt(np.maximum(rows * share * (1 - share), 1e-9))
    bad = rows - good
    odds = np.log((good + share) / (good[-1] + 1)) - np.log((bad + 1 - share) / (bad[-1] + 1))
    return np.append(np.where(far, odds, 0.0)[:-1], 1.0)


def fit(
    data: Presence, target: np.ndarray, weight: np.ndarray, scale: np.ndarray, steps: int = 120, decay: float = 1.0
) -> np.ndarray:
    """Logistic regression on scaled features with an intercept last, by adaptive
    gradient steps."""
    weights = np.zeros(data.width + 1)
    seen = np.full(data.width + 1, 1e-8)
    for _ in range(steps):
        gradient = scale * data.sums(weight * (sigmoid(data.scores(weights * scale)) - target))
        gradient[:-1] += decay * weights[:-1]
        seen += gradient**2
        weights -= 0.5 * gradient / np.sqrt(seen)
    return weights * scale


def pseudo_labels(views: list[Presence], weights: list[np.ndarray], confidence: float) -> list[np.ndarray]:
    """What each view is taught by the other: 1 good, 0 bad, NaN where that is not sure."""
    sure = [sigmoid(v.scores(w)) for v, w in zip(views, weights)]
    return [np.where((p > confidence) | (p < 1 - confidence), p > 0.5, np.nan) for p in reversed(sure)]


def taught_counts(features: DataFrame, weights: list[np.ndarray], confidence: float) -> list[np.ndarray]:
    """Per view, the pseudo-labelled documents that hold each feature and the good
    ones of these, over all rows of ``features``.

    Every task sums its own rows first; what is collected has a row per feature.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((2, len(w))) for w in weights]
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                views = [Presence(part.column(n), len(w) - 1) for n, w in zip(VIEWS, weights)]
                for total, view, label in zip(totals, views, pseudo_labels(views, weights, confidence)):
                    total += [view.sums((~np.isnan(label)).astype(float)), view.sums(np.nan_to_num(label))]
        for number, total in enumerate(totals):
            held = np.flatnonzero(total[0])
            columns = [np.full(len(held), number), held, *total[:, held].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=COUNTS)

    counted = features.mapInArrow(count, ", ".join(f"{c} long" for c in COUNTS))
    summed = counted.groupBy("view", "feature").agg(F.sum("documents").alias("documents"), F.sum("good").alias("good"))
    totals = [np.zeros((2, len(w))) for w in weights]
    for r in summed.collect():
        totals[r.view][:, r.feature] = r.documents, r.good
    return totals


def cotrain(
    views: list[Presence], target: np.ndarray, held_out: np.ndarray, features: DataFrame, limits: Limits
) -> tuple[list[np.ndarray], np.ndarray]:
    """Weights of both views, and of their combination (two and an intercept).

    ``views`` and ``target`` (1 or 0) are those of the labelled documents, of
    which ``held_out`` marks the ones kept for calibration; ``features`` holds
    the numbered features of all others.
    """
    train = (~held_out).astype(float)
    known = [np.array([v.sums(train), v.sums(train * target)]) for v in views]
    weights = [fit(v, target, train, telling(*k)) for v, k in zip(views, known)]
    for _ in range(limits.rounds):
        taught = taught_counts(features, weights, limits.confidence)
        # Pseudo-labels weigh half as much as labels.
        weights = [fit(v, target, train, telling(*(k + t / 2))) for v, k, t in zip(views, known, taught)]
    truth = target[held_out]
    scaled = [calibrate(v.scores(w)[held_out], truth) for v, w in zip(views, weights)]
    prior = np.log(truth.mean() / (1 - truth.mean()))
    return weights, np.array([*(slope for slope, _ in scaled), sum(shift for _, shift in scaled) - prior])


def calibrate(scores: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn a view's scores into log-odds.

    A view whose scores do not rise with the truth has slope 0 and says no more
    than the share of good documents.
    """
    middle, spread = scores.mean(), scores.std() or 1.0
    inputs = np.stack([(scores - middle) / spread, np.ones(len(scores))])

    def loss(line: np.ndarray) -> float:
        odds = line @ inputs
        return float(np.sum(np.logaddexp(0, odds) - target * odds) + 0.05 * line[0] ** 2)

    line = np.zeros(2)
    for _ in range(50):
        p = sigmoid(line @ inputs)
        slope = inputs @ (p - target) + [0.1 * line[0], 0.0]
        step = np.linalg.solve((inputs * (p * (1 - p))) @ inputs.T + np.diag([0.1, 1e-6]), slope)
        while loss(line - step) > loss(line) and np.abs(step).max() > 1e-9:
            step = step / 2
        line = line - step
    if line[0] <= 0:
        return 0.0, float(np.log(target.mean() / (1 - target.mean())))
    return float(line[0] / spread), float(line[1] - line[0] * middle / spread)


@dataclass(frozen=True)
class Model:
    """Feature weights of both views (intercept under None) and their blend."""

    text: dict[str | None, float]
    metadata: dict[str | None, float]
    blend: tuple[float, float, float]

    def score(self, text: str, lang: str | None, source: str | None, n_chars: int | None) -> float:
        """Probability that the document is good."""
        views = []
        for weights, found in ((self.text, text_features(text)), (self.metadata, metadata_features(lang, source, n_chars))):
            views.append(weights[None] + sum(weights[f] for f in sorted(weights.keys() & found)))
        return float(sigmoid(np.array(self.blend[0] * views[0] + self.blend[1] * views[1] + self.blend[2])))


METADATA = ["lang", "source", "n_chars"]

#: Columns of numbered features, one for each view.
VIEWS = ["text_found", "metadata_found"]
COUNTS = ["view", "feature", "documents", "good"]

#: Documents whose numbered features a task counts at once.
SLICE_ROWS = 1000


def numbered_features(docs: DataFrame, places: list[dict[str, int]], keep: list[str]) -> DataFrame:
    """The ``keep`` columns of documents and the numbers of the features they hold, per view."""
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(v, T.ArrayType(T.IntegerType())) for v in VIEWS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                facts = zip(*(part.column(c).to_pylist() for c in METADATA))
                found = (map(text_features, texts), (metadata_features(*f) for f in facts))
                numbers = [[sorted(p[f] for f in row if f in p) for row in rows] for p, rows in zip(places, found)]
                arrays = [part.column(c) for c in keep] + [pa.array(n, pa.list_(pa.int32())) for n in numbers]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(*dict.fromkeys([*keep, "text", *METADATA])).mapInArrow(run, schema)


def common_features(docs: DataFrame, least: int) -> list[dict[str, int]]:
    """Numbers of the features that at least so many documents hold, per view."""
    schema = T.StructType([T.StructField(v, T.ArrayType(T.StringType())) for v in VIEWS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                facts = zip(*(part.column(c).to_pylist() for c in METADATA))
                found = [[list(text_features(t)) for t in texts], [list(metadata_features(*f)) for f in facts]]
                yield pa.RecordBatch.from_arrays([pa.array(f, pa.list_(pa.string())) for f in found], names=VIEWS)

    found = docs.select("text", *METADATA).mapInArrow(run, schema)
    each = [found.select(F.lit(i).alias("view"), F.explode(v).alias("feature")) for i, v in enumerate(VIEWS)]
    counts = each[0].unionAll(each[1]).groupBy("view", "feature").count().where(F.col("count") >= least)
    names = sorted((r.view, r.feature) for r in counts.collect())
    return [{f: n for n, f in enumerate(f for view, f in names if view == i)} for i in range(len(VIEWS))]


def train(docs: DataFrame, labels: DataFrame, limits: Limits = Limits()) -> Model:
    """Fit a model on documents and ``labels`` of (doc_id, good).

    Rows of labels with a null are left out, and an id with contrary labels is
    bad.  Of more labels than the limit, those ids whose hashes are smallest are
    learnt from, so they are the same on every run.  All other documents, with or
    without an id and as often as they occur, are pseudo-labelled.  With labels
    of one kind only, or none, every document scores alike and is kept.
    """
    known = labels.dropna(subset=["doc_id", "good"]).groupBy("doc_id").agg(F.min(F.col("good").cast("int")).alias("good"))
    docs = docs.select("doc_id", "text", *METADATA)
    # Labels without a document teach nothing and must not use up the limit.
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    order = ["place", "doc_id"]
    chosen = present.withColumn("place", F.xxhash64("doc_id")).orderBy(*order).limit(limits.labelled)
    chosen = saved(chosen, "quality-labels")
    # At most ``limits.labelled`` ids: small by definition.
    labelled = saved(docs.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "quality-labelled")
    places = common_features(labelled, limits.least_documents)
    table = numbered_features(labelled, places, [*order, "good"]).toArrow()
    # In the order of the hashes, every fourth document is a fair sample of them.
    table = table.sort_by([(c, "ascending") for c in order]).combine_chunks()
    target = table["good"].to_numpy().astype(float)
    held_out = np.arange(1, len(target) + 1) % 4 == 0
    if len(set(target[held_out])) < 2 or len(set(target[~held_out])) < 2:
        return Model({None: 0.0}, {None: 0.0}, (0.0, 0.0, 4.0))
    views = [Presence(pa.concat_arrays(table[v].chunks), len(p)) for v, p in zip(VIEWS, places)]
    others = docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    features = saved(numbered_features(others, places, []), "quality-features")
    weights, blend = cotrain(views, target, held_out, features, limits)
    text, metadata = (dict(zip([*p, None], w.tolist())) for p, w in zip(places, weights))
    return Model(text, metadata, tuple(blend.tolist()))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` and ``quality``, the probability of a good document.

    Null and empty texts are scored by their metadata and style alone; repeated
    rows stay; a column named quality is replaced.
    """
    schema = T.StructType([f for f in docs.schema if f.name.lower() != "quality"] + [T.StructField("quality", T.DoubleType())])

    def run(batches):
        for batch in batches:
            for part, texts in slices(batch):
                facts = [part.column(c).to_pylist() for c in METADATA]
                scores = [model.score(*row) for row in zip(texts, *facts)]
                arrays = [part.column(n) for n in schema.names[:-1]]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(scores, pa.float64())], names=schema.names)

    return docs.select(*[f"`{n}`" for n in schema.names[:-1]]).mapInArrow(run, schema)


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents; good means of good quality and not toxic."""
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    return read(spark, folder, "labels").select("doc_id", good)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, and which of them are kept."""
    docs = read(spark, folder, "documents").select("doc_id", "text", *METADATA)
    model = train(docs, good_labels(spark, folder))
    return score_documents(docs, model).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
