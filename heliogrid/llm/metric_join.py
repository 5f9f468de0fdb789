"""Exact links between vectors of high cosine, by a metric range join.

On the unit sphere, a least cosine is a greatest distance. Pivots part the
vectors into cells: each belongs to its nearest pivot. A vector can only be
linked into another cell if it is not much further from that cell's pivot than
from its own; the triangle inequality says how much. It is sent to the pairs
of cells where that holds, and every pair of cells is joined on its own.

Cells hold a bounded number of vectors: a crowded pivot gets several. Equal
vectors are joined once, with their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.llm.batches import Scratch
from heliogrid.llm.components import components
from heliogrid.llm.vectors import finite, matrix

# Vectors of one cell, and pivots at most: they are broadcast, a few MB.
CELL, MOST_PIVOTS = 2048, 4096
LINKS = "a long, b long, links long"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def padded(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def spanning_links(rows: np.ndarray, columns: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Links that join what all links between nodes join; ``group`` is updated."""
    kept = []
    cuts = np.flatnonzero(np.diff(rows, prepend=-1)).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(rows)]):
        row, near = int(rows[a]), columns[a:b]
        groups, first = np.unique(group[near], return_index=True)
        for other, at in zip(groups.tolist(), first.tolist()):
            if other != group[row]:
                kept.append((row, int(near[at])))
                group[group == other] = group[row]
    return kept


def join_cells(least_cosine: float):
    def join(key: tuple, table: pa.Table) -> pa.Table:
        """Links between two cells, or within one: each vector's number of
        links (b null), and enough of the links to keep their groups whole."""
        cell = table["cell"].to_numpy()
        order = np.argsort(cell, kind="stable")
        ids, copies = table["id"].to_numpy()[order], table["copies"].to_numpy()[order]
        vectors = unit(matrix(table["vector"]))[order]
        within = key[0].as_py() == key[1].as_py()
        split = 0 if within else int((cell == cell.min()).sum())
        links = np.zeros(len(ids), dtype=np.int64)
        group, kept = np.arange(len(ids)), []
        if within or 0 < split < len(ids) or cell.min(initial=0) != cell.max(initial=0):
            for start in range(0, len(ids) if within else split, 512):
                stop = min(start + 512, len(ids) if within else split)
                row, column = np.nonzero(vectors[start:stop] @ vectors[split:].T >= least_cosine)
                row, column = row + start, column + split
                different = row != column
                row, column = row[different], column[different]
                links += np.bincount(row, weights=copies[column], minlength=len(ids)).astype(np.int64)
                if not within:
                    links += np.bincount(column, weights=copies[row], minlength=len(ids)).astype(np.int64)
                kept += spanning_links(row, column, group)
        linked = np.flatnonzero(links)
        a = np.concatenate([ids[linked], ids[[x for x, _ in kept]]]) if kept else ids[linked]
        b = pa.array([None] * len(linked) + ids[[y for _, y in kept]].tolist() if kept else [None] * len(linked), type=pa.int64())
        return pa.table([pa.array(a, type=pa.int64()), b, pa.array(np.append(links[linked], np.zeros(len(kept), np.int64)))], names=["a", "b", "links"])

    return join


def near_vectors(df: DataFrame, least_cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component, kept) for every row.

    - ``n_links``: other rows whose cosine with this one is ``least_cosine`` or more,
    - ``component``: the smallest key that such links reach,
    - ``kept``: whether that is the row's own key.

    Cosines are taken in double precision. Vectors that are null, zero, or hold
    null or non-finite components link with nothing, not even their copies, and
    neither do rows without a key. Shorter vectors count as ending in zeros.
    """
    if not 0 < least_cosine <= 1:
        raise ValueError("least_cosine must be above 0, at most 1")
    spark, scratch = df.sparkSession, Scratch(df.sparkSession, "metric-join")
    reach = (2 - 2 * least_cosine) ** 0.5
    column = F.col(f"`{vector}`")
    usable = finite(column) & F.coalesce(F.exists(column, lambda x: x != 0), F.lit(False)) & F.col(f"`{key}`").isNotNull()
    rows = df.select(F.col(f"`{key}`").alias(key), F.when(usable, column).alias("vector"))
    distinct = rows.filter("vector is not null").groupBy("vector").agg(F.min(key).cast("long").alias("first"), F.count("*").alias("copies"))
    # Keys may repeat over different vectors, so distinct vectors get numbers of their own. They are
    # written, as a later scan may cut its files otherwise when executors have come or gone.
    distinct = scratch.save(distinct.withColumn("id", F.monotonically_increasing_id()))
    total = distinct.count()
    n_pivots = min(MOST_PIVOTS, total // CELL + 1)
    chosen = distinct.orderBy(F.xxhash64("id")).limit(n_pivots).select("vector").toArrow()
    pivots = spark.sparkContext.broadcast(unit(matrix(chosen["vector"])) if total else np.ones((1, 1)))

    def place(batches):
        for batch in batches:
            vectors = unit(matrix(pa.chunked_array([batch.column(0)])))
            width = max(vectors.shape[1], pivots.value.shape[1])
            products = padded(vectors, width) @ padded(pivots.value, width).T
            distances = np.sqrt(np.maximum(0, 2 - 2 * products))
            own = distances.min(axis=1)
            near = [np.flatnonzero(d <= o + 2 * reach + 1e-9).tolist() for d, o in zip(distances, own)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(distances.argmin(axis=1), type=pa.int64()), pa.array(near, type=pa.list_(pa.int64()))],
                names=["vector", "id", "copies", "pivot", "near"],
            )

    placed = scratch.save(
        distinct.select("vector", "id", "copies").mapInArrow(
            place, f"vector {dict(distinct.dtypes)['vector']}, id long, copies long, pivot long, near array<long>"
        )
    )
    # One row for each pivot: how many cells its vectors need, and the first one's number.
    sizes = {r["pivot"]: r["count"] for r in placed.groupBy("pivot").count().collect()}
    cells = [-(-sizes.get(p, 0) // CELL) for p in range(n_pivots)]
    firsts = np.append(0, np.cumsum(cells)).tolist()
    first_cell, n_cells = F.lit(firsts), F.lit(cells)
    at = F.col("pivot").cast("int")
    cell = F.get(first_cell, at) + F.pmod(F.xxhash64("id"), F.get(n_cells, at)).cast("int")
    others = F.flatten(
        F.transform(
            F.filter("near", lambda p: F.get(n_cells, p.cast("int")) > 0),
            lambda p: F.sequence(F.get(first_cell, p.cast("int")), F.get(first_cell, p.cast("int") + 1) - 1),
        )
    )
    sent = placed.withColumn("cell", cell.cast("long")).select("id", "vector", "copies", "cell", F.explode(others).alias("other"))
    sent = sent.withColumns({"low": F.least("cell", F.col("other").cast("long")), "high": F.greatest("cell", F.col("other").cast("long"))})
    found = scratch.save(sent.select("id", "vector", "copies", "cell", "low", "high").groupBy("low", "high").applyInArrow(join_cells(least_cosine), LINKS))
    links = found.filter("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    joined = components(scratch, found.filter("b is not null").select("a", "b"))
    classes = distinct.join(links, "id", "left").join(joined, distinct.id == joined.node, "left")
    classes = classes.select("vector", "first", F.coalesce("component", "id").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    names = classes.groupBy("group").agg(F.min("first").alias("component"))
    classes = classes.join(names, "group").select("vector", "n_links", "component")
    result = rows.join(classes, "vector", "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", F.col(key).cast("long")).alias("component")
    )
    return result.withColumn("kept", F.col(key) == F.col("component"))
