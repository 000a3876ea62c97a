"""Exact top-k inner-product search with a ball tree per shard.

Vectors are dealt into shards of bounded size, and each shard's ball tree is built once
and written as one row. Blocks of queries then visit the trees: a ball can hold no score
above (query . centre) + |query| * radius, so nodes are visited in the order of that bound
and skipped once it falls below the query's k-th score so far. Every block first searches
one shard; the k-th scores found there are shared with its searches of all other shards.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import materialize

LEAF = 256


def _dump(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _load(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as found:
        return {name: found[name] for name in found.files}


def build_tree(ids: np.ndarray, points: np.ndarray, leaf: int = LEAF) -> dict[str, np.ndarray]:
    """A balanced ball tree: node i covers rows lo[i]:hi[i] of the reordered points.

    Nodes are split at the median of the widest dimension, so equal points are split as well.
    Children follow their parent by their numbers in ``left`` and ``right`` (-1: a leaf).
    """
    order, nodes, todo = np.argsort(ids, kind="stable"), [], [(0, len(ids), -1, 0)]
    while todo:
        lo, hi, parent, side = todo.pop()
        some = points[order[lo:hi]].astype(np.float64)
        centre = some.mean(axis=0)
        radius = math.sqrt(((some - centre) ** 2).sum(axis=1).max())
        if parent >= 0:
            nodes[parent][side] = len(nodes)
        nodes.append([lo, hi, -1, -1, centre, radius])
        if hi - lo > leaf:
            widest = np.argmax(some.max(axis=0) - some.min(axis=0))
            order[lo:hi] = order[lo:hi][np.argsort(some[:, widest], kind="stable")]
            middle = (lo + hi) // 2
            todo += [(lo, middle, len(nodes) - 1, 2), (middle, hi, len(nodes) - 1, 3)]
    lo, hi, left, right, centres, radii = zip(*nodes)
    return {"ids": ids[order], "points": points[order], "lo": np.array(lo), "hi": np.array(hi),
            "left": np.array(left), "right": np.array(right), "centres": np.array(centres), "radii": np.array(radii)}


def search_tree(tree: dict[str, np.ndarray], own: np.ndarray, queries: np.ndarray, k: int,
                floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids (queries by k) of the best rows other than a query's own.

    Rows scoring below a query's ``floor`` may be left out. Ties go to the smaller id; places
    without a row hold the smallest long.
    """
    none = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), none, np.int64)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max, np.int64)
    wide = queries.astype(np.float64)
    norms = np.sqrt((wide ** 2).sum(axis=1))
    reach = norms.max(initial=0) * math.sqrt(float((tree["points"].astype(np.float64) ** 2).sum(axis=1).max()))
    exact = reach < 2.0 ** 52  # every partial sum is then a whole number that a double holds
    points = tree["points"].astype(np.float64 if exact else np.int64)
    bounds = wide @ tree["centres"].T + norms[:, None] * tree["radii"]
    bounds += 1e-9 * (1 + np.abs(bounds)) + 1e-12 * reach

    def visit(node: int, some: np.ndarray) -> None:
        some = some[bounds[some, node] >= np.maximum(scores[some, -1], floor[some])]
        if not len(some):
            return
        left, right = tree["left"][node], tree["right"][node]
        if left >= 0:
            first = bounds[some, left] >= bounds[some, right]
            for child, group in ((left, some[first]), (right, some[~first]), (right, some[first]), (left, some[~first])):
                if len(group):
                    visit(child, group)
            return
        rows = slice(tree["lo"][node], tree["hi"][node])
        new = ((wide if exact else queries)[some] @ points[rows].T).astype(np.int64)
        names = tree["ids"][rows]
        new[own[some][:, None] == names] = none
        better = new.max(axis=1) >= np.maximum(scores[some, -1], floor[some])
        some, new = some[better], new[better]
        if len(some):
            all_scores = np.concatenate([scores[some], new], axis=1)
            all_ids = np.concatenate([ids[some], np.broadcast_to(names, new.shape)], axis=1)
            all_ids[all_scores == none] = np.iinfo(np.int64).max
            best = np.lexsort((all_ids, -all_scores.astype(np.float64) if exact else ~all_scores), axis=1)[:, :k]
            scores[some], ids[some] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)

    visit(0, np.arange(len(queries)))
    return scores, ids


def _pack(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    frame = frame.sort_values("id")
    return frame["id"].to_numpy(np.int64), np.stack(frame["point"].to_numpy()).astype(np.int64)


def _tree_row(key, frame: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"size": [key[0]], "shard": [key[1]], "tree": [_dump(**build_tree(*_pack(frame)))]})


def _block_row(key, frame: pd.DataFrame) -> pd.DataFrame:
    ids, points = _pack(frame)
    return pd.DataFrame({"size": [key[0]], "block": [key[1]], "queries": [_dump(ids=ids, points=points)]})


def _search(k: int):
    """Search one tree for one block of queries; either may be absent where lengths differ."""
    def run(key, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({name: [] for name in ("size", "block", "query_id", "vec_id", "score")})
        queries, floors = _load(asked["queries"][0]), asked["floors"][0]
        floor = np.full(len(queries["ids"]), np.iinfo(np.int64).min)
        if floors is not None and len(floors):
            known = {f["query_id"]: f["kth"] for f in floors}
            floor = np.array([known.get(q, f) for q, f in zip(queries["ids"].tolist(), floor.tolist())])
        scores, ids = search_tree(_load(held["tree"][0]), queries["ids"], queries["points"], k, floor)
        at, place = np.nonzero(scores > np.iinfo(np.int64).min)
        return pd.DataFrame({"size": key[0], "block": key[2], "query_id": queries["ids"][at],
                             "vec_id": ids[at, place], "score": scores[at, place]})
    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = 16384,
                 block_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best inner products of every query.

    ``vectors`` has (id, point), an array of longs whose products fit into a long; ``is_query``
    marks the query rows. A query's own row is no candidate; ties go to the smaller id, ranks
    start at 1. Only vectors of equal length are compared. Rows with a null id and null or empty points take no part.
    """
    rows = materialize(vectors.filter(F.col("id").isNotNull() & (F.size("point") > 0)).select(
        "id", "point", F.size("point").alias("size"), is_query.alias("asks")), "vectors")
    counts = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, math.ceil(counts[0] / shard_rows)), max(1, math.ceil(counts[1] / block_rows))
    deal = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("long")
    trees = materialize(rows.select("size", deal(shards).alias("shard"), "id", "point").groupBy("size", "shard")
                        .applyInPandas(_tree_row, "size int, shard long, tree binary"), "trees")
    queries = materialize(rows.filter("asks").select("size", deal(blocks).alias("block"), "id", "point")
                          .groupBy("size", "block")
                          .applyInPandas(_block_row, "size int, block long, queries binary"), "query-blocks")
    def search(asked: DataFrame, home: bool) -> DataFrame:
        """Every block meets its home shard, or every other one. Each pair gets its tree and its queries in one shuffle."""
        def meet(df: DataFrame, other: str, n: int) -> DataFrame:
            at_home = F.col("shard") == F.pmod("block", F.lit(shards))
            return (df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>")))
                    .filter(at_home if home else ~at_home).groupBy("size", "shard", "block"))
        return meet(asked, "shard", shards).cogroup(meet(trees, "block", blocks)).applyInPandas(
            _search(k), "size int, block long, query_id long, vec_id long, score long")

    no_floors = F.lit(None).cast("array<struct<query_id: long, kth: long>>")
    first = materialize(search(queries.withColumn("floors", no_floors), True), "first")
    floors = (first.groupBy("size", "block", "query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n"))
              .filter(F.col("n") == k).groupBy("size", "block")
              .agg(F.collect_list(F.struct("query_id", "kth")).alias("floors")))
    rest = search(queries.join(floors, ["size", "block"], "left"), False)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.union(rest).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled(column: str, factor: int = 64) -> Column:
    """floor(factor * x) of every component, or null if the array or a component is null or not finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(column, lambda x: F.floor(F.lit(factor) * x.cast("double"))))


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth embedding."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), scaled("embedding").alias("point"))
    return top_products(vectors, F.col("id") % 20 == 0)
