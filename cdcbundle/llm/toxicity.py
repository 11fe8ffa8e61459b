"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Each n-gram's presence is weighted by how much more often it occurs in toxic
than in other training texts (its log-count ratio), and a logistic regression is
fitted on these scaled features.  Counting and scoring run in Spark tasks; the
regression sees only the few n-grams that tell the classes apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcbundle.llm.arrow import BASE, appended, characters, mix, slices
from cdcbundle.llm.tables import settled, table

SIZES = (4, 5, 6)
BITS = 20
REJECT_AT = 0.7
BLOCK_ROWS = 250


def grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length: bucket of every character n-gram, and the row it belongs to.

    Texts are read whole and in lower case; no n-gram crosses from one text to the next.
    """
    points, bounds = characters(pc.utf8_lower(column))
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left = bounds[1:][rows] - np.arange(len(points))
    values = mix(points.astype(np.uint64))
    total = values
    for size in range(2, max(SIZES) + 1):
        if len(total) < 2:
            return
        total = total[:-1] * BASE + values[size - 1 :]
        if size in SIZES:
            whole = left[: len(total)] >= size
            yield (mix(total + np.uint64(size)) >> np.uint64(64 - BITS)).astype(np.int64)[whole], rows[: len(total)][whole]


@dataclass
class GramModel:
    """Weights of the n-gram buckets that count, and the intercept."""

    intercept: float
    buckets: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))

    def place(self) -> np.ndarray:
        """For every bucket its position among :attr:`buckets`, or -1."""
        places = np.full(1 << BITS, -1, np.int32)
        places[self.buckets] = np.arange(len(self.buckets))
        return places

    def present(self, column: pa.Array, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and positions of the model's n-grams that occur in each text, each once."""
        found = [np.empty(0, np.int64)]
        for ids, rows in grams(column):
            at = places[ids]
            hit = np.flatnonzero(at >= 0)
            found.append(rows[hit] * len(self.buckets) + at[hit])
        return np.divmod(np.unique(np.concatenate(found)), max(1, len(self.buckets)))

    def score(self, column: pa.Array, places: np.ndarray) -> np.ndarray:
        """Probability of the toxic class for each text."""
        rows, at = self.present(column, places)
        total = np.bincount(rows, self.weights[at], len(column)) if len(rows) else np.zeros(len(column))
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -40, 40)))


def marked(bits: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the bits set in each row of a packed table of ``count`` columns, one row after another, and each row's bounds among them."""
    columns, lengths = [np.empty(0, np.min_scalar_type(count))], [np.zeros(1, np.int64)]
    for start in range(0, len(bits), BLOCK_ROWS):
        block = np.unpackbits(bits[start : start + BLOCK_ROWS], axis=1, count=count)
        columns.append(np.nonzero(block)[1].astype(columns[0].dtype))
        lengths.append(block.sum(1, dtype=np.int64))
    return np.concatenate(columns), np.cumsum(np.concatenate(lengths))


def fit_logistic(bits: np.ndarray, scale: np.ndarray, labels: np.ndarray, steps: int = 300):
    """Logistic regression with an absolute-value penalty on sparse 0/1 features times ``scale``.

    ``bits`` has a row of packed features for each label.  The penalty shrinks
    as the examples grow in number, as chance differences do.  Returns the
    weights, already multiplied by ``scale``, and the intercept.  Solved by
    accelerated proximal gradient steps, which go through the examples in blocks:
    beside the features that are set, two bytes each, little memory is needed.
    """
    n, k = len(labels), len(scale)
    penalty = 0.01 / np.sqrt(n)
    columns, bounds = marked(bits, k)
    blocks = [(start, min(n, start + BLOCK_ROWS)) for start in range(0, n, BLOCK_ROWS)]
    inside = lambda start, stop: columns[bounds[start] : bounds[stop]]
    spread = lambda values, start, stop: np.repeat(values, np.diff(bounds[start : stop + 1]))

    def ahead(w: np.ndarray) -> np.ndarray:
        scaled = scale * w
        return np.concatenate([np.bincount(spread(np.arange(j - i), i, j), scaled[inside(i, j)], j - i) for i, j in blocks])

    def back(e: np.ndarray) -> np.ndarray:
        return scale * sum(np.bincount(inside(i, j), spread(e[i:j], i, j), k) for i, j in blocks)

    probe = np.ones(k)
    for _ in range(15):
        probe = back(ahead(probe / np.linalg.norm(probe)))
    rate = 1 / (0.25 * (np.linalg.norm(probe) / n + 1))
    base = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weights, intercept = np.zeros(k), float(np.log(base / (1 - base)))
    at, at_intercept, momentum = weights, intercept, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(ahead(at) + at_intercept, -40, 40))) - labels
        moved = at - rate * back(error) / n
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        new_intercept = at_intercept - rate * error.mean()
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        at = new + (momentum - 1) / faster * (new - weights)
        at_intercept = new_intercept + (momentum - 1) / faster * (new_intercept - intercept)
        weights, intercept, momentum = new, new_intercept, faster
    return weights * scale, intercept


def gram_counts(training: DataFrame) -> DataFrame:
    """In how many toxic and other training texts each n-gram bucket occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for part in slices(batch):
                labels = part.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
                for ids, rows in grams(part.column("text")):
                    row, bucket = np.divmod(np.unique((rows << BITS) + ids), 1 << BITS)
                    for label in (0, 1):
                        counts[label] += np.bincount(bucket[labels[row] == label], minlength=1 << BITS)
        seen = np.flatnonzero(counts.sum(0))
        yield pa.RecordBatch.from_pydict({"bucket": seen, "others": counts[0][seen], "toxic": counts[1][seen]})

    counted = training.mapInArrow(count, "bucket long, others long, toxic long")
    return counted.groupBy("bucket").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic"))


def train(training: DataFrame, features: int = 3000) -> GramModel:
    """Fit a model on ``training`` with columns ``text`` and ``label`` (1 toxic, 0 not).

    The caller bounds the number of rows.  Of all n-grams, the ``features``
    whose class frequencies differ most surely take part.  Without both classes
    the model gives every text the same score.
    """
    totals = training.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    toxic, others = int(totals["toxic"]), int(totals["n"] - totals["toxic"])
    if not toxic or not others:
        return GramModel(float(np.log((toxic + 0.5) / (others + 0.5))) if toxic + others else 0.0)
    p, q = (F.col("toxic") + 0.5) / (toxic + 1), (F.col("others") + 0.5) / (others + 1)
    surety = F.abs(p - q) / F.sqrt(p * (1 - p) / toxic + q * (1 - q) / others)
    counts = gram_counts(training).filter(F.col("toxic") + F.col("others") >= 3)
    best = counts.select("bucket", F.log(p / q).alias("ratio"), surety.alias("surety")).orderBy(F.desc("surety"), "bucket").limit(features).collect()
    model = GramModel(0.0, np.array([r["bucket"] for r in best], np.int64), np.array([r["ratio"] for r in best]))
    if not best:
        return GramModel(float(np.log(toxic / others)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = model.place()
        for batch in batches:
            for part in slices(batch):
                present = np.zeros((part.num_rows, len(model.buckets)), bool)
                present[model.present(part.column("text"), places)] = True
                bits = [row.tobytes() for row in np.packbits(present, axis=1)]
                yield pa.RecordBatch.from_pydict({"label": part.column("label").cast(pa.int32()), "bits": pa.array(bits, pa.binary())})

    described = training.mapInArrow(describe, "label int, bits binary").collect()  # a bit for each text and n-gram
    bits = np.frombuffer(b"".join(r["bits"] for r in described), np.uint8).reshape(len(described), -1)
    weights, intercept = fit_logistic(bits, model.weights, np.array([r["label"] for r in described], float))
    used = np.flatnonzero(weights)
    return GramModel(float(intercept), model.buckets[used], weights[used])


def scored(documents: DataFrame, model: GramModel) -> DataFrame:
    """Add ``score``, from 0 to 1, to ``documents`` with a ``text``; null and empty texts get the score of no evidence."""
    fields = [f for f in documents.schema.fields if f.name != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = model.place()
        for batch in batches:
            for part in slices(batch):
                yield appended(part, {"score": pa.array(model.score(part.column("text"), places))})

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in fields)
    return documents.mapInArrow(score, f"{schema}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the model on it: a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train_on_labels(documents: DataFrame, labels: DataFrame, most: int = 20_000) -> GramModel:
    """Fit on at most ``most`` labelled documents outside the held-out third, taken by hash of their id.

    A document with several labels counts as toxic if one says so.  Rows
    without an id or a label are not used.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``most`` small rows
    return train(settled(texts.select("text", "label")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether it was held out of training."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = train_on_labels(documents, table(spark, folder, "labels"))
    return scored(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted")
    )


def without_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """``documents`` without those that score as toxic; the labels in ``folder`` train the model."""
    model = train_on_labels(documents, table(spark, folder, "labels"))
    return scored(documents, model).filter(F.col("score") < REJECT_AT).select(*documents.columns)
