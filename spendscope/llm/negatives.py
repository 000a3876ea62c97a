"""Hard negatives for training: rows of another label that score almost as high as an anchor's true matches.

Both searches, for the positives and then for the negatives just below each, are joins by a threshold
on inner products. Anchors and rows meet in tiles of bounded size. In a tile, rows lie in an inverted index by
groups of dimensions, the heaviest first. A row is left out of the lists from the dimension on at which the norm
of its rest can't reach the threshold with any anchor. An anchor adds up partial scores list by list and drops
rows that can't reach its threshold with the norms that remain; only the survivors are multiplied exactly.
Thresholds begin high and are lowered until an anchor has all the rows it asks for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.ball_tree import scaled
from spendscope.session import materialize

TILE_ROWS = 1 << 15
TILE_ANCHORS = 1 << 14
LIST_DIMENSIONS = 8


class ThresholdIndex:
    """Rows by groups of dimensions, for anchors that need at least ``least`` of a row per unit of their own norm."""

    def __init__(self, points: np.ndarray, tails: np.ndarray, least: float):
        self.tails, self.lists = tails, []
        for number, at in enumerate(range(0, points.shape[1], LIST_DIMENSIONS)):
            rows = np.flatnonzero(tails[:, number] >= least)
            place = np.full(len(points), -1)
            place[rows] = np.arange(len(rows))
            self.lists.append((rows, place, points[rows, at:at + LIST_DIMENSIONS]))

    def candidates(self, query: np.ndarray, query_tails: np.ndarray, threshold: float) -> np.ndarray:
        """Rows whose inner product with the query may reach the threshold; no other row does."""
        rows = self.lists[0][0]
        sums, owed = np.zeros(len(rows)), query_tails[0] * self.tails[rows, 0]
        for number, (_, place, values) in enumerate(self.lists):
            places = place[rows]
            listed = places >= 0
            part = query[number * LIST_DIMENSIONS:(number + 1) * LIST_DIMENSIONS]
            sums[listed] += values[places[listed]] @ part
            owed[listed] = query_tails[number + 1] * self.tails[rows[listed], number + 1]
            stays = sums + owed >= threshold
            rows, sums, owed = rows[stays], sums[stays], owed[stays]
        return rows


def _tails(points: np.ndarray) -> np.ndarray:
    """Norms of what is left of every row from each group of dimensions on, and 0 at the end."""
    squares = np.add.reduceat(points ** 2, np.arange(0, points.shape[1], LIST_DIMENSIONS), axis=1)
    return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(points), 1)), axis=1))


def join_above(points: np.ndarray, anchors: np.ndarray, thresholds: np.ndarray,
               enough: Callable[[int, np.ndarray, np.ndarray, float], bool]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, rows, scores): for each anchor all rows that reach one of its thresholds.

    ``thresholds`` has a row per anchor, descending. The first is taken at which ``enough`` holds for
    (anchor, rows, scores, threshold), or else the last. Points and anchors are whole numbers.
    """
    wide, asked = points.astype(np.float64), anchors.astype(np.float64)
    order = np.argsort(-(wide ** 2).sum(axis=0), kind="stable")
    tails, asked_tails = _tails(wide[:, order]), _tails(asked[:, order])
    reach = tails[:, 0].max(initial=0) * asked_tails[:, 0].max(initial=0)
    exact = (wide, asked) if reach < 2.0 ** 52 else (points, anchors)  # a double then holds every partial sum
    slack = 1e-9 * (1 + reach)
    left = np.arange(len(anchors))
    for level in range(thresholds.shape[1]):
        if not len(left):
            return
        floors, norms = thresholds[left, level] - slack, np.maximum(asked_tails[left, 0], 1e-300)
        index = ThresholdIndex(wide[:, order], tails, float((floors / norms).min()))
        open_ = []
        for anchor, floor in zip(left.tolist(), floors.tolist()):
            rows = index.candidates(asked[anchor, order], asked_tails[anchor], floor)
            scores = (exact[0][rows] @ exact[1][anchor]).astype(np.int64)
            reached = scores >= thresholds[anchor, level]
            rows, scores = rows[reached], scores[reached]
            if level == thresholds.shape[1] - 1 or enough(anchor, rows, scores, thresholds[anchor, level]):
                yield anchor, rows, scores
            else:
                open_.append(anchor)
        left = np.array(open_, int)


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the highest scores, ties by smaller id."""
    return np.lexsort((ids, ~scores))[:count]


def _matrix(rows: pa.Table) -> np.ndarray:
    points = rows.column("point").combine_chunks()
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1)


def _column(rows: pa.Table, name: str) -> np.ndarray:
    return rows.column(name).combine_chunks().to_numpy(zero_copy_only=False)


def _positives(count: int):
    schema = pa.schema([("anchor_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return schema.empty_table()
        ids, own, points, asked = _column(rows, "id"), _column(anchors, "id"), _matrix(rows), _matrix(anchors)
        norm = lambda x: np.sqrt((x.astype(np.float64) ** 2).sum(axis=1))
        thresholds = np.outer(norm(asked) * norm(points).max(), [0.75, 0.5, 0.25, 0.0, 0.0])
        thresholds[:, -1] = -np.inf  # takes every row
        found = [schema.empty_table()]
        for anchor, some, scores in join_above(points, asked, thresholds, lambda a, r, s, t: len(r) > count):
            other = ids[some] != own[anchor]
            some, scores = some[other], scores[other]
            best = _best(ids[some], scores, count)
            found.append(pa.table([np.full(len(best), own[anchor]), ids[some][best], scores[best]], schema=schema))
        return pa.concat_tables(found)
    return run


def _window_floor(scores: np.ndarray, share: int) -> np.ndarray:
    """The least whole number that is ``share`` hundredths of each score or more."""
    whole, rest = np.divmod(scores, 100)
    return whole * share - (-rest * share) // 100


def _negatives(count: int, share: int):
    schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("negative_id", pa.int64()),
                        ("positive_score", pa.int64()), ("negative_score", pa.int64())])

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            return schema.empty_table()
        ids, own, points, asked = _column(rows, "id"), _column(anchors, "id"), _matrix(rows), _matrix(anchors)
        both = pa.concat_arrays([t.column("label").combine_chunks() for t in (rows, anchors)]).dictionary_encode()
        labels, own_labels = np.split(both.indices.to_numpy(zero_copy_only=False), [len(ids)])
        windows = [(np.array([p["id"] for p in some]), np.array([p["score"] for p in some], np.int64))
                   for some in anchors.column("positives").to_pylist()]
        floors = [_window_floor(tops, share) for _, tops in windows]
        lowest = np.array([f.min() for f in floors], np.float64)
        gap = np.maximum(np.array([tops.min() for _, tops in windows]) - lowest, 0)
        thresholds = lowest[:, None] + np.outer(gap, [0.75, 0.5, 0.0])

        def enough(anchor: int, some: np.ndarray, scores: np.ndarray, threshold: float) -> bool:
            scores = scores[labels[some] != own_labels[anchor]]
            return all(floor >= threshold or (scores <= top).sum() >= count
                       for top, floor in zip(windows[anchor][1], floors[anchor]) if floor <= top)

        found = [schema.empty_table()]
        for anchor, some, scores in join_above(points, asked, thresholds, enough):
            other = labels[some] != own_labels[anchor]
            some, scores = some[other], scores[other]
            for positive, top, floor in zip(*windows[anchor], floors[anchor]):
                inside = (scores >= floor) & (scores <= top)
                best = _best(ids[some[inside]], scores[inside], count)
                same = lambda value: np.full(len(best), value)
                found.append(pa.table([same(own[anchor]), same(positive), ids[some[inside]][best], same(top),
                                       scores[inside][best]], schema=schema))
        return pa.concat_tables(found)
    return run


def _tiles(rows: DataFrame, anchors: DataFrame, keys: list[str], row_parts: Column, anchor_parts: Column, work, schema: str) -> DataFrame:
    """Apply ``work`` to every pair of a part of the rows and a part of the anchors that agree in ``keys``."""
    part = lambda parts: F.pmod(F.xxhash64("id"), parts).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), parts.cast("int") - 1))
    tile = [*keys, "row_part", "anchor_part"]
    left = rows.withColumn("row_part", part(row_parts)).withColumn("anchor_part", every(anchor_parts))
    # Anchors are rows too; new names for their columns keep the two sides apart.
    own = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
    right = own.withColumn("anchor_part", part(anchor_parts)).withColumn("row_part", every(row_parts))
    return left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInArrow(work, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80,
                   tile_rows: int = TILE_ROWS, tile_anchors: int = TILE_ANCHORS) -> DataFrame:
    """For every anchor and each of its best rows of the same label, the best rows of other labels just below.

    ``vectors`` has id, label and point, an array of longs whose products fit into a long. An anchor's positives are its
    ``positives`` highest inner products among other rows of its label. For each, the ``negatives`` highest rows of
    other labels are taken whose score is at least ``share`` hundredths of the positive's and not above it, so none
    for a score below 0. Ties go to the smaller id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score. Rows with a null id or label, or a null or empty point, take no part; of rows with
    equal ids the one with the least label and point does. Only vectors of equal length are compared.
    """
    usable = vectors.filter("id is not null and label is not null and size(point) > 0")
    rows = materialize(usable.groupBy("id").agg(F.min(F.struct("label", "point")).alias("row"))
                       .select("id", "row.label", "row.point", F.size("row.point").alias("width")), "vectors")
    anchors = rows.filter(is_anchor)
    parts = lambda count, size: F.greatest(F.ceil(count / size), F.lit(1))
    n_rows, n_anchors = rows.count(), anchors.count()
    sizes = materialize(rows.groupBy("width", "label").agg(
        parts(F.count("*"), tile_rows).alias("row_parts"), parts(F.count_if(is_anchor), tile_anchors).alias("anchor_parts")),
        "label-sizes")
    same = _tiles(rows.join(sizes, ["width", "label"]), anchors.join(sizes, ["width", "label"]), ["width", "label"],
                  F.col("row_parts"), F.col("anchor_parts"), _positives(positives), "anchor_id long, id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = (same.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    asking = materialize(anchors.join(best, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "anchors")
    near = _tiles(rows, asking, ["width"], parts(F.lit(n_rows), tile_rows), parts(F.lit(n_anchors), tile_anchors),
                  _negatives(negatives, share),
                  "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; a seventh of the labels is moved on by one as noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), label.alias("label"), scaled("embedding", 256).alias("point"))
    return hard_negatives(vectors, F.col("id") % 100 == 0)
