"""Exact search for the highest inner products with M-trees.

Vectors are dealt into blocks, and each block becomes a tree of pages. A page
has a centre, a radius that covers all below it and its distance from the
centre above. Queries go through a tree best first: the page that may hold the
nearest vector is opened next, and the search ends when no page can beat the
results so far. The triangle inequality rules out pages and vectors by the
stored distances, before any distance to them is computed.

One more coordinate gives all vectors of a block the same norm. Then the
nearest vector is the one with the highest inner product, and the distance is
a metric.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliogrid.llm.batches import Scratch
from heliogrid.llm.vectors import finite, matrix

# Vectors of one tree, queries that search it together, vectors and pages of one page.
BLOCK, QUERIES, PAGE, FAN = 4096, 4096, 256, 8
FOUND = "query long, query_id long, vec_id long, score long"


@dataclass
class Page:
    centre: np.ndarray
    radius: float
    from_above: float
    rows: np.ndarray | None
    distances: np.ndarray | None
    pages: list["Page"]


class MTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.norm = float(norms.max())
        self.placed = np.column_stack([vectors, np.sqrt(self.norm - norms)])
        # Rounding may shift a distance by this much.
        self.slack = 1e-6 * (1 + self.norm**0.5)
        self.root = self.build(np.arange(len(ids)), None)

    def build(self, rows: np.ndarray, above: np.ndarray | None) -> Page:
        centre = self.placed[rows].mean(axis=0)
        distances = np.linalg.norm(self.placed[rows] - centre, axis=1)
        from_above = 0.0 if above is None else float(np.linalg.norm(centre - above))
        page = Page(centre, float(distances.max()), from_above, None, None, [])
        if len(rows) <= PAGE:
            page.rows, page.distances = rows, distances
            return page
        seeds = [int(np.argmax(distances))]
        nearest = np.linalg.norm(self.placed[rows] - self.placed[rows[seeds[0]]], axis=1)
        owner = np.zeros(len(rows), dtype=int)
        for _ in range(FAN - 1):
            seed = int(np.argmax(nearest))
            to_seed = np.linalg.norm(self.placed[rows] - self.placed[rows[seed]], axis=1)
            owner[to_seed < nearest] = len(seeds)
            nearest = np.minimum(nearest, to_seed)
            seeds.append(seed)
        groups = [rows[owner == g] for g in range(FAN)]
        if max(map(len, groups)) > 0.9 * len(rows):
            # Copies and lone outliers do not part by distance.
            groups = np.array_split(rows[np.argsort(distances, kind="stable")], FAN)
        page.pages = [self.build(g, centre) for g in groups if len(g)]
        return page

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` highest (score, id), ties to the smaller id."""
        own = float(query @ query)
        wide = np.append(query, 0.0)
        best: list[tuple[int, int]] = []
        reach = np.inf
        first = float(np.linalg.norm(wide - self.root.centre))
        heap = [(first - self.root.radius, 0, first, self.root)]
        pushed = 0
        while heap:
            bound, _, distance, page = heapq.heappop(heap)
            if bound > reach:
                break
            if page.rows is None:
                for below in page.pages:
                    if abs(distance - below.from_above) - below.radius > reach:
                        continue
                    to = float(np.linalg.norm(wide - below.centre))
                    if to - below.radius <= reach:
                        pushed += 1
                        heapq.heappush(heap, (to - below.radius, pushed, to, below))
                continue
            rows = page.rows if reach == np.inf else page.rows[np.abs(distance - page.distances) <= reach]
            scores, ids = self.vectors[rows] @ query, self.ids[rows]
            if len(best) == k:
                good = scores >= best[-1][0]
                scores, ids = scores[good], ids[good]
            other = ids != query_id
            scores, ids = scores[other], ids[other]
            order = np.lexsort((ids, -scores))[:k]
            best = sorted([*best, *zip(scores[order].astype(int).tolist(), ids[order].tolist())], key=lambda x: (-x[0], x[1]))[:k]
            if len(best) == k:
                reach = max(0.0, own + self.norm - 2 * best[-1][0]) ** 0.5 + self.slack
        return best


def highest_products(df: DataFrame, is_query: str, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner
    product for every row where the SQL condition ``is_query`` holds.

    Components become ``floor(scale * x)``, so scores are whole numbers, exact
    up to 2^53. A row is no candidate for its own id; ties go to the smaller id.
    Rows that repeat an id are queries and candidates each on their own.
    Rows without a key, and vectors that are null, empty or hold null or
    non-finite components, take no part. Shorter vectors count as ending in zeros.
    """
    scratch = Scratch(df.sparkSession, "metric-search")
    whole = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(scale * x.cast("double")).cast("double"))
    rows = df.filter(finite(F.col(f"`{vector}`")) & F.col(f"`{key}`").isNotNull())
    rows = scratch.save(rows.select(F.col(f"`{key}`").cast("long").alias("id"), whole.alias("vector"), F.expr(is_query).alias("asks"), F.monotonically_increasing_id().alias("row")))
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, parts = -(-sizes[0] // BLOCK) or 1, -(-sizes[1] // QUERIES) or 1
    # Written with the table, row numbers stay the same whenever a task is run again.
    numbered = rows.withColumn("number", F.xxhash64("row"))
    every = F.sequence(F.lit(0), F.lit(parts - 1))
    held = numbered.select("row", "id", "vector", F.lit(False).alias("asks"), F.pmod("number", F.lit(blocks)).cast("int").alias("block"), F.explode(every).alias("part"))
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    asked = numbered.filter("asks").select("row", "id", "vector", "asks", F.explode(every).alias("block"), F.pmod("number", F.lit(parts)).cast("int").alias("part"))

    def search(table: pa.Table) -> pa.Table:
        ids, vectors = table["id"].to_numpy(), matrix(table["vector"])
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        found = []
        if asks.any() and not asks.all():
            tree = MTree(ids[~asks], vectors[~asks])
            for row, query_id, query in zip(table["row"].to_numpy()[asks].tolist(), ids[asks].tolist(), vectors[asks]):
                found += [(row, query_id, i, s) for s, i in tree.search(query_id, query, k)]
        columns = zip(*found) if found else ([], [], [], [])
        return pa.table([pa.array(c, type=pa.int64()) for c in columns], names=["query", "query_id", "vec_id", "score"])

    found = held.unionByName(asked).groupBy("block", "part").applyInArrow(search, FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
