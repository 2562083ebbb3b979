"""Find each query vector's nearest vectors by cosine, through multiprobe p-stable hashing.

Unit vectors are projected on normally distributed directions, and each projection falls into
one of four intervals; a table's cell is the combination of its intervals. At a given cosine, a
neighbour's projection is normally distributed around that part of the query's, which gives
every cell a chance of holding it. A query visits cells in the order of that chance until the chances of all its
tables add up to the wanted recall. Vectors in visited cells are ranked by their exact cosine.

The harder the data, the more cells it takes: neighbours almost as far away as any other
vector mean that much of the table is visited. Large cells, and the queries that visit them,
are split into blocks; a block returns only the best few of each query, so a vector that a
third of all rows share is no burden. Queries that met fewer than ``k`` vectors visit all cells.

Nulls and odd rows: vectors that are null, empty, zero, or hold null or non-finite numbers take
no part, nor do those of another length than most. Equally near vectors rank by ``vec_id``.
Repeated rows with one ``vec_id`` count as one. Other columns are ignored. An empty table
gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.llm.tables import read, save

K = 5
RECALL = 0.97
TABLES = 2
DIRECTIONS = 4
EDGES = np.array([-0.67, 0.0, 0.67])
# Cosine that neighbours are expected to have at least.
COSINE = 0.3
BLOCK = 4096
CELLS = (len(EDGES) + 1) ** DIRECTIONS
FOUND = "query_id long, vec_id long, score double"


def projections(vectors: np.ndarray, table: int) -> np.ndarray:
    return vectors @ np.random.default_rng(table).normal(size=(vectors.shape[1], DIRECTIONS))


def cells_of(vectors: np.ndarray, table: int) -> np.ndarray:
    """The cell of each unit vector, numbered over all tables."""
    places = np.searchsorted(EDGES, projections(vectors, table))
    return table * CELLS + places @ (len(EDGES) + 1) ** np.arange(DIRECTIONS)


def cells_to_visit(vector: np.ndarray, table: int, chance: float) -> np.ndarray:
    """Cells in order of their chance of holding a neighbour, up to the wanted sum."""
    total = np.ones(1)
    for x in projections(vector[None], table)[0]:
        spread = math.sqrt(2 * (1 - COSINE**2))
        below = [0.0, *(0.5 + 0.5 * math.erf((edge - COSINE * x) / spread) for edge in EDGES), 1.0]
        total = np.multiply.outer(np.diff(below), total).ravel()
    order = np.argsort(-total, kind="stable")
    return table * CELLS + order[: np.searchsorted(np.cumsum(total[order]), chance) + 1]


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.square(vectors).sum(axis=1))[:, None]


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector``: those that have a direction, of the most common length."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = (
        embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    length = good.agg(F.mode(F.size("vector"))).first()[0]
    return good.where(F.size("vector") == F.lit(length))


def placed(vectors: DataFrame, chance: float | None = None) -> DataFrame:
    """Each vector once per table with its ``cell``, or with each it visits, given a ``chance``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            units = unit(matrix(batch["vector"]))
            for table in range(TABLES):
                if chance is None:
                    rows, cells = np.arange(len(units)), cells_of(units, table)
                else:
                    visits = [cells_to_visit(x, table, chance) for x in units]
                    rows, cells = np.repeat(np.arange(len(units)), [len(x) for x in visits]), np.concatenate(visits)
                yield pa.RecordBatch.from_arrays([batch["vec_id"].take(pa.array(rows)), pa.array(cells)], ["vec_id", "cell"])

    return vectors.mapInArrow(place, "vec_id long, cell long")


def nearest_in_block(k: int):
    """Rank a block's vectors for each query that visits it."""

    def rank(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(vectors) and len(queries):
            ids, values = vectors["vec_id"].to_numpy(), matrix(vectors["vector"])
            wanted, asked = queries["vec_id"].to_numpy(), matrix(queries["vector"])
            units, sizes = unit(values), np.sqrt(np.square(values).sum(axis=1))
            for at in range(0, len(asked), 256):
                rough = unit(asked[at : at + 256]) @ units.T
                rough[wanted[at : at + 256, None] == ids] = -np.inf
                least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for i, row in enumerate(rough):
                    near = np.flatnonzero((row >= least[i] - 1e-9) & (row > -np.inf))
                    own = asked[at + i]
                    score = (values[near] * own).sum(axis=1) / (sizes[near] * np.sqrt(np.square(own).sum()))
                    best = np.lexsort((ids[near], -score))[:k]
                    out.append((np.full(len(best), wanted[at + i]), ids[near][best], score[best]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return rank


def search(vectors: DataFrame, queries: DataFrame, k: int, chance: float) -> DataFrame:
    """The best ``k`` of each query in the visited cells, with their exact cosines."""
    dealt = save(placed(vectors), "cells")
    blocks = dealt.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    held = dealt.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")
    visits = placed(queries, chance).join(blocks, "cell")
    asked = visits.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    left = held.join(vectors, "vec_id").groupBy("cell", "block")
    right = asked.join(queries, "vec_id").groupBy("cell", "block")
    found = left.cogroup(right).applyInArrow(nearest_in_block(k), FOUND).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(embeddings: DataFrame, is_query, k: int = K, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` for rows that ``is_query`` picks."""
    vectors = save(usable(embeddings), "vectors")
    queries = vectors.where(is_query)
    found = save(search(vectors, queries, k, 1 - (1 - recall) ** (1 / TABLES)), "found")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = save(queries.join(enough, "vec_id", "left_anti"), "short")
    if not short.isEmpty():
        found = found.join(enough, F.col("query_id") == enough["vec_id"], "left_semi").unionByName(search(vectors, short, k, 1.0))
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(read(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
