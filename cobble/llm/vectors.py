"""Exact top-k by inner product over a Voronoi partition of the rows.

Pivots split the rows into cells.  A row of a cell lies within the cell's radius
of its pivot, so it can score at most ``query . pivot + |query| * radius`` with a
query.  Each query is first compared with the cell that promises most.  Its k-th
best score there is a bound that all other cells have to reach; only to those is
the query copied.  Scores are inner products of whole numbers, hence exact as
long as they fit 64 bits.

Cells and queries that meet are dealt out in blocks of bounded size, so neither
a much repeated vector nor a cell that every query visits fills one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..storage import saved
from ..tables import read_table

SCALE = 1024
#: Rows per cell aimed at, and the most cells; they only set how fine the partition is.
CELL_ROWS, MAX_CELLS = 2000, 4096
#: Rows and queries that meet in one task at a time.
ROW_BLOCK, QUERY_BLOCK = 8000, 1000


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, scale: int = SCALE) -> DataFrame:
    """id and vector floor(scale * x).

    Rows without an id are left out, as are vectors that are null or have a null or non-finite component.
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("id"), F.transform(values, lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    found = np.zeros((len(column), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return found


def best_in_block(k: int, width: int):
    """Function of a block of queries and a block of rows: the k best rows of each query but itself."""
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        query_ids, ids, found = queries["id"].to_numpy(), rows["id"].to_numpy(), ([], [], [])
        if len(query_ids) and len(ids):
            q, x = matrix(queries["vector"], width), matrix(rows["vector"], width)
            exact = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * width < 2**53
            scores = (q.astype(float) @ x.T.astype(float)).astype(np.int64) if exact else q @ x.T
            for query, own in zip(query_ids, scores, strict=True):
                other = np.flatnonzero(ids != query)
                if len(other) > k:
                    own_other = own[other]
                    other = other[own_other >= np.partition(own_other, len(other) - k)[len(other) - k]]
                best = other[np.lexsort((ids[other], -own[other]))[:k]]
                for column, values in zip(found, (np.full(len(best), query), ids[best], own[best]), strict=True):
                    column.append(values)
        columns = [pa.array(np.concatenate(c) if c else np.zeros(0, np.int64), pa.int64()) for c in found]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    return search


def search_cells(visits: DataFrame, rows: DataFrame, sizes: DataFrame, k: int, width: int) -> DataFrame:
    """The k best rows of each query (id, vector) in each block of the cells it visits."""
    def blocks(count: str, size: int):
        return F.ceil(F.col(count) / size)

    plan = F.broadcast(sizes.join(visits.groupBy("cell").agg(F.count("*").alias("queries")), "cell"))  # one row per cell at most
    left = visits.join(plan, "cell").select(
        "cell", "id", "vector", F.pmod(F.xxhash64("id"), blocks("queries", QUERY_BLOCK)).alias("query_block"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks("rows", ROW_BLOCK) - 1)).alias("row_block"))
    right = rows.join(plan, "cell").select(
        "cell", "id", "vector", F.explode(F.sequence(F.lit(0).cast("long"), blocks("queries", QUERY_BLOCK) - 1)).alias("query_block"),
        F.pmod(F.xxhash64("id"), blocks("rows", ROW_BLOCK)).alias("row_block"))
    keys = ["cell", "query_block", "row_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(best_in_block(k, width), "query_id bigint, vec_id bigint, score bigint")


def best(found: DataFrame, k: int) -> DataFrame:
    """Each query's k highest scores; of equal ones the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(rows: DataFrame, is_query, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """query_id, rank, vec_id, score: the k best rows for every row that satisfies ``is_query`` (a condition on ``id``).

    A query with fewer than k other rows gets all of them.
    """
    data = saved(whole_vectors(rows, vec_id, vector, scale), "vectors")
    count, width = data.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    cells = int(min(MAX_CELLS, max(1, count // CELL_ROWS)))
    sample = data.orderBy(F.xxhash64("id"), "id").limit(cells).select("vector").toArrow()
    pivots = matrix(sample["vector"], width).astype(float) if count else np.zeros((1, width))
    sent = data.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = sent.value
        lengths = (pivots**2).sum(axis=1)
        for batch in batches:
            x = matrix(batch.column("vector"), width).astype(float)
            cell = (lengths - 2 * x @ pivots.T).argmin(axis=1)
            apart = np.sqrt(((x - pivots[cell])**2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(apart)], ["id", "vector", "cell", "apart"])

    placed = saved(data.mapInArrow(assign, "id bigint, vector array<bigint>, cell int, apart double"), "placed-vectors")
    sizes = saved(placed.groupBy("cell").agg(F.count("*").alias("rows"), F.max("apart").alias("radius")), "cell-summaries")
    radius = np.full(len(pivots), -np.inf)  # of cells without rows: never visited
    for row in sizes.collect():
        radius[row.cell] = row.radius
    bounds = data.sparkSession.sparkContext.broadcast((pivots, radius))

    def reach(batch: pa.RecordBatch) -> np.ndarray:
        """The highest score possible in each cell, with room for rounding."""
        pivots, radius = bounds.value
        q = matrix(batch.column("vector"), width).astype(float)
        length = np.sqrt((q**2).sum(axis=1))[:, None]
        high = q @ pivots.T + np.where(np.isinf(radius), 0, radius) * length
        return np.where(np.isinf(radius), -np.inf, high + 1 + 1e-9 * length * (np.abs(pivots).max(initial=0) * width + 1))

    def first_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach(batch).argmax(axis=1), pa.int32())], ["id", "vector", "cell"])

    def other_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = batch.column("least").to_numpy(zero_copy_only=False).astype(float)
            visited = reach(batch)
            visited[np.arange(len(visited)), batch.column("cell").to_numpy()] = -np.inf
            query, cell = np.nonzero((visited >= np.where(np.isnan(least), -np.inf, least)[:, None]) & np.isfinite(visited))
            part = batch.select(["id", "vector"]).take(pa.array(query))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell, pa.int32())], ["id", "vector", "cell"])

    schema = "id bigint, vector array<bigint>, cell int"
    queries = saved(data.where(is_query).mapInArrow(first_cell, schema), "queries")
    first = saved(best(search_cells(queries, placed, sizes, k, width), k), "first-cells")
    sure = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    more = saved(queries.join(sure, "id", "left").mapInArrow(other_cells, schema), "visits")
    return best(first.drop("rank").unionByName(search_cells(more, placed, sizes, k, width)), k)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest-scoring embeddings for every hundredth id, against all others."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("id") % 100 == 0)
