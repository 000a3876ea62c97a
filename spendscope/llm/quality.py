"""Quality classifier by co-training on two views of a page.

One logistic model sees the text's content (its words and its shape), the other the page's
metadata. In every round both rate all documents without a label, and documents that one model is
sure of train the other. On labelled rows held back from training, each model's score is
calibrated, and the calibrated log-odds add up to one score for every document.

Features are taken from whole texts and written once, and the rounds read only them. Bounds apply
to what a fit takes in: the labelled rows, and the sure documents drawn in a round.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.word_arrays import row_slices, text_buffers, word_hashes
from spendscope.session import materialize

#: Printable ASCII signs one by one, then letters, digits and white space as classes.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_CLASS = np.full(256, len(_SIGNS), np.int64)
_CLASS[_SIGNS] = np.arange(len(_SIGNS))
for _i, _span in enumerate((range(65, 91), range(97, 123), range(48, 58), (9, 11, 12, 13, 32), (10,), range(128, 256))):
    _CLASS[list(_span)] = len(_SIGNS) + 1 + _i
CLASSES = int(_CLASS.max()) + 1
SLOTS = 32
#: Words are counted in this many slots by their hash. Their features are scaled down, so that the
#: ridge penalty weighs more on them than on the shape of the text.
WORD_SLOTS, WORD_SCALE = 256, 0.2
#: Features of each view.
VIEWS = {"content": WORD_SLOTS + CLASSES + 4, "metadata": 2 * SLOTS + 1}


def content_features(texts: pa.Array) -> np.ndarray:
    """Per text: square-rooted shares of word slots and byte classes, then word length, repeated and distinct words, length."""
    data, offsets = text_buffers(texts)
    sizes, count = np.diff(offsets), len(texts)
    text = np.repeat(np.arange(count), sizes)
    shares = np.bincount(text * CLASSES + _CLASS[data], minlength=count * CLASSES).reshape(count, CLASSES)
    shares = np.sqrt(shares / np.maximum(sizes, 1)[:, None])
    words, bounds = word_hashes(data, offsets)
    n = np.diff(bounds)
    of = np.repeat(np.arange(count), n)
    repeats = np.bincount(of[1:][(words[1:] == words[:-1]) & (of[1:] == of[:-1])], minlength=count)
    order = np.lexsort((words, of))
    new = np.append(True, (words[order][1:] != words[order][:-1]) | (of[1:] != of[:-1]))[:len(words)]
    distinct = np.bincount(of[new], minlength=count)
    per_word = np.maximum(n, 1)
    slots = of * WORD_SLOTS + (words % np.uint64(WORD_SLOTS)).astype(np.int64)
    bag = np.sqrt(np.bincount(slots, minlength=count * WORD_SLOTS).reshape(count, WORD_SLOTS) / per_word[:, None])
    return np.column_stack([bag, shares, np.log1p(sizes / per_word), repeats / per_word,
                            distinct / per_word ** 0.8, np.log1p(n)])


def metadata_features(slots: list[np.ndarray], chars: np.ndarray) -> np.ndarray:
    """One-hot slots of hashed metadata values and the logarithm of the stated length."""
    hot = [np.eye(SLOTS)[slot] for slot in slots]
    return np.column_stack([*hot, np.log1p(np.maximum(chars, 0))])


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights (the last is the intercept) of a ridge-penalised logistic model, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


class Model:
    """A standardised logistic model with a calibrated log-odds."""

    def __init__(self, x: np.ndarray, y: np.ndarray, scale: np.ndarray | float = 1.0):
        """``scale`` multiplies the standardised features; small ones are penalised more."""
        self.mean, spread = x.mean(axis=0), x.std(axis=0)
        self.spread = np.where(spread < 1e-6, 1, spread)
        self.scale = scale
        self.weights, self.calibration = fit_logistic(self._scaled(x), y), np.array([1.0, 0.0])

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -8, 8) * self.scale

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self._scaled(x) @ self.weights[:-1] + self.weights[-1]

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        self.calibration = fit_logistic(self.raw(x)[:, None], y)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.raw(x) * self.calibration[0] + self.calibration[1]


class CoTrained:
    """Two models trained on each other's sure labels, and their combined score."""

    def __init__(self, views: list[np.ndarray], labels: np.ndarray,
                 ask: Callable[[list[Model], int], list[tuple[np.ndarray, np.ndarray]]], rounds: int = 3):
        """``views`` holds a matrix per view; every fifth labelled row calibrates only.

        ``ask(models, turn)`` returns for each view the features and labels of documents that the
        other view's model is sure of. They replace those of the turn before.
        """
        held = np.arange(len(labels)) % 5 == 4
        scales = [np.repeat([WORD_SCALE, 1.0], [WORD_SLOTS, VIEWS["content"] - WORD_SLOTS]), 1.0]

        def fit(more: list[tuple[np.ndarray, np.ndarray]]) -> list[Model]:
            models = [Model(np.concatenate([view[~held], x]), np.concatenate([labels[~held], y]), scale)
                      for view, scale, (x, y) in zip(views, scales, more)]
            for model, view in zip(models, views):
                model.calibrate(view[held], labels[held])
            return models

        self.models = fit([(view[:0], labels[:0]) for view in views])
        for turn in range(1, rounds + 1):
            self.models = fit(ask(self.models, turn))
        rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.prior = np.log(rate / (1 - rate))

    def scores(self, views: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of good quality by each view and by both."""
        odds = [model.log_odds(view) for model, view in zip(self.models, views)]
        return [1 / (1 + np.exp(-np.clip(x, -500, 500))) for x in (*odds, sum(odds) - self.prior)]


def _views(part: pa.RecordBatch) -> list[np.ndarray]:
    number = lambda name: part.column(name).to_numpy(zero_copy_only=False)
    return [content_features(part.column("text")), metadata_features([number("s0"), number("s1")], number("chars"))]


def _inputs(docs: DataFrame, id_column: str, text_column: str):
    """Ids, whole texts and hashed metadata; absent and null metadata have a slot of their own."""
    slot = lambda name: (F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(SLOTS)) if name in docs.columns
                         else F.lit(0)).cast("int")
    chars = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(0.0)
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), slot("lang").alias("s0"),
                       slot("source").alias("s1"), F.coalesce(chars, F.lit(0.0)).alias("chars"))


def _featured(inputs: DataFrame, kept: str) -> DataFrame:
    """The column ``kept`` of every row, a hash of its id to draw by, and each view's features as 16-bit floats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                found = [pa.array([row.tobytes() for row in view.astype(np.float16)], pa.binary()) for view in _views(part)]
                yield pa.record_batch([part.column(kept), part.column("draw"), *found], names=[kept, "draw", *VIEWS])

    kind = inputs.schema[kept].dataType.simpleString()
    return inputs.withColumn("draw", F.xxhash64(F.lit(5), "id")).mapInArrow(
        run, f"{kept} {kind}, draw long, content binary, metadata binary")


def _matrix(column: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    """Features of every row as they were before ``_featured`` packed them."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), VIEWS[view]).astype(float)


def _draw_share(rows: int, count: int) -> Column:
    """Whether a row is among about ``rows`` of ``count``, by its hash in column ``draw``."""
    return F.pmod("draw", F.lit(1 << 30)) < math.ceil((1 << 30) * min(1.0, rows / max(count, 1)))


def _sure_labels(pool: DataFrame, models: list[Model], sure: float) -> DataFrame:
    """(learner, good, draw, features): what each model is sure of, with the features that the other model sees."""
    odds = np.log(sure / (1 - sure))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for teacher, (model, view, other) in enumerate(zip(models, VIEWS, reversed(VIEWS))):
                found = model.log_odds(_matrix(batch.column(view), view))
                rows = pa.array(np.flatnonzero(np.abs(found) >= odds))
                yield pa.record_batch({
                    "learner": pa.array(np.full(len(rows), 1 - teacher, np.int32)),
                    "good": pa.array(found > 0).take(rows), "draw": batch.column("draw").take(rows),
                    "features": batch.column(other).take(rows)})

    return pool.mapInArrow(run, "learner int, good boolean, draw long, features binary")


def train_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_rows: int = 8000, sure_rows: int = 4000, sure: float = 0.95,
                  rounds: int = 3) -> CoTrained | None:
    """Fit the two models on about ``label_rows`` labelled rows, drawn by hash, and on each other's labels.

    ``labels`` has (id, quality), 1 for good; rows with a null label count as not labelled. In every
    round each model rates all rows without a label, and the other learns from those rated good or bad with a
    probability of ``sure`` or more: about ``sure_rows`` in the last round and fewer before, drawn by hash, good and bad
    ones in the proportion of the labelled rows. Without ten rows of either quality there is no model.
    """
    inputs = _inputs(docs, id_column, text_column)
    known = (labels.select(F.col(id_column).alias("id"), F.col("quality").cast("double").alias("quality"))
             .filter("id is not null and quality is not null"))
    chosen = known.withColumn("draw", F.xxhash64(F.lit(5), "id")).filter(_draw_share(label_rows, known.count())).drop("draw")
    rows = _featured(inputs.join(F.broadcast(chosen), "id"), "quality").toArrow()
    quality = rows.column("quality").to_numpy()
    if min((quality == 1).sum(), (quality == 0).sum()) < 10:
        return None
    # Rows arrive in the order of the input's partitions; sorting makes the fit repeatable.
    order = np.lexsort((quality, rows.column("draw").to_numpy()))
    views, quality = [_matrix(rows.column(name), name)[order] for name in VIEWS], quality[order]
    pool = materialize(_featured(inputs, "id").join(known.select("id"), "id", "left_anti").drop("id"), "features")

    def ask(models: list[Model], turn: int) -> list[tuple[np.ndarray, np.ndarray]]:
        found = _sure_labels(pool, models, sure)
        take = F.lit(False)
        for row in found.groupBy("learner", "good").count().collect():
            part = sure_rows * turn / rounds * (quality.mean() if row["good"] else 1 - quality.mean())
            take |= (F.col("learner") == row["learner"]) & (F.col("good") == row["good"]) & _draw_share(part, row["count"])
        rows = found.filter(take).toArrow().sort_by([("draw", "ascending"), ("features", "ascending")])
        learner, good = rows.column("learner").to_numpy(), rows.column("good").to_numpy().astype(float)
        return [(_matrix(rows.column("features").filter(pa.array(learner == i)), view), good[learner == i])
                for i, view in enumerate(VIEWS)]

    return CoTrained(views, quality, ask, rounds)


def score_quality(docs: DataFrame, model: CoTrained | None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(id, content_score, metadata_score, quality_score) of every row; null without a model.

    Null and empty texts are scored like any other, by their features.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                found = model.scores(_views(part)) if model else [np.full(part.num_rows, np.nan)] * 3
                yield pa.record_batch([part.column("id"), *[pa.array(x, from_pandas=True) for x in found]],
                                      names=["id", "content_score", "metadata_score", "quality_score"])

    kind = docs.select(id_column).schema[0].dataType.simpleString()
    return _inputs(docs, id_column, text_column).mapInArrow(
        score, f"id {kind}, content_score double, metadata_score double, quality_score double"
    ).withColumnRenamed("id", id_column)


def rate_documents(spark, data_dir: str) -> DataFrame:
    """Quality scores of all documents and whether each is kept, at even odds or better."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).withColumn("keep", F.coalesce(F.col("quality_score") >= 0.5, F.lit(True)))
