"""Exact search for the highest inner products, by the threshold algorithm.

Candidates are dealt into blocks. In a block every dimension has its own list
of candidates, sorted by value. Queries read all lists from their ends inwards;
what they have not met can score no more than the values where they stand
allow. A query stops when that bound is below its k-th best score. The best of
every block are ranked together at the end.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that meet in one task, on average at most.
CANDIDATES, QUERIES = 16384, 1024
FIRST_DEPTH = 16
OUT_OF_RANGE = np.iinfo(np.int64).min


def _exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, by way of floats where those are exact."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2.0 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    if largest >= 2.0 ** 63:
        raise OverflowError("components are too large for 64-bit scores; use a smaller scale")
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def _best(scores: np.ndarray, places: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of every row with their places; equal scores go to the lower place."""
    width = min(k, scores.shape[1])
    room = int(places.max(initial=0)) + 1
    usable = scores[scores != OUT_OF_RANGE]
    if usable.size and np.abs(usable).max() < 2 ** 62 // room:
        # One number holds both score and place, so that a partial sort decides ties as well.
        both = np.where(scores == OUT_OF_RANGE, OUT_OF_RANGE, scores * room + (room - 1 - places))
        at = np.argpartition(both, scores.shape[1] - width, axis=1)[:, scores.shape[1] - width:]
    else:
        at = np.lexsort((places, np.where(scores == OUT_OF_RANGE, np.inf, -scores.astype(float))), axis=1)[:, :width]
    return np.take_along_axis(scores, at, 1), np.take_along_axis(places, at, 1)


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, id and score of the best candidates of a block; a query's own id is no candidate."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    n = len(ids)
    lists = np.argsort(vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, lists, 0)
    met = np.zeros(n, bool)
    scores = np.full((len(queries), k), OUT_OF_RANGE)
    places = np.zeros((len(queries), k), np.int64)
    reading = np.arange(len(queries))
    done, depth = 0, FIRST_DEPTH
    while len(reading) and done < n:
        depth = min(depth, n)
        fresh = np.zeros(n, bool)
        fresh[lists[done:depth].ravel()] = fresh[lists[n - depth:n - done].ravel()] = True
        new = np.flatnonzero(fresh & ~met)
        met |= fresh
        if len(new):
            found = _exact_products(queries[reading], vectors[new])
            found[query_ids[reading, None] == ids[new]] = OUT_OF_RANGE
            scores[reading], places[reading] = _best(
                np.concatenate([scores[reading], found], axis=1),
                np.concatenate([places[reading], np.broadcast_to(new, found.shape)], axis=1), k)
        if depth < n and not met.all():
            ends = np.maximum(queries[reading] * values[n - 1 - depth], queries[reading] * values[depth])
            # An equal score with a smaller id would still count, so the bound has to be lower.
            reading = reading[ends.sum(axis=1) >= scores[reading].min(axis=1)]
        else:
            break
        done, depth = depth, depth * 2
    row, column = np.nonzero(scores != OUT_OF_RANGE)
    return row, ids[places[row, column]], scores[row, column]


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, key: str = "vec_id",
                 vector: str = "embedding", candidates: int = CANDIDATES, queries: int = QUERIES) -> DataFrame:
    """The k highest inner products of every query with the other rows.

    Components count as floor(scale * x). ``is_query`` marks the queries among
    the rows. Returns query_id, rank, vec_id and score; ties go to the smaller
    id. Rows with a null key or vector, or a null or non-finite component, take no part;
    vectors meet only those of their own length. Repeated query rows ask once;
    an id with several vectors asks for each of them.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    sizes = usable.agg(F.count("*"), F.count_if("q")).first()
    n_blocks, n_parts = max(1, -(-sizes[0] // candidates)), max(1, -(-sizes[1] // queries))
    place = F.xxhash64("id", "v")
    asked = usable.where("q").select("id", "v").distinct().select(
        "id", "v", F.lit(True).alias("asks"), F.pmod(place, F.lit(n_parts)).alias("part"),
        F.explode(_numbers(n_blocks)).alias("block"))
    offered = usable.select(
        "id", "v", F.lit(False).alias("asks"), F.explode(_numbers(n_parts)).alias("part"),
        F.pmod(place, F.lit(n_blocks)).alias("block"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks, ids = rows["asks"].to_numpy(), rows["id"].to_numpy()
        values = np.floor(scale * np.stack(rows["v"].to_numpy()))
        row, found, score = search_block(ids[asks], values[asks], ids[~asks], values[~asks], k)
        return pd.DataFrame({"query_id": ids[asks][row], "query_row": rows["place"].to_numpy()[asks][row],
                             "vec_id": found, "score": score})

    met = asked.unionByName(offered).withColumn("place", place).withColumn("length", F.size("v"))
    best = met.where("length > 0").groupBy("part", "block", "length").applyInPandas(
        search, "query_id long, query_row long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
