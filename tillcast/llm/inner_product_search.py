"""Exact search for the vectors of greatest inner product.

The distances of every vector to a fixed set of pivots are computed once. For
a query, the greatest difference to its own pivot distances is a lower bound
on the distance to a vector, and with both lengths an upper bound on the inner
product. Candidates are scored in the order of their bounds until no bound can
beat the scores found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources.sinks import cut_lineage
from tillcast.sources.tables import table_path

PIVOTS = 64
BLOCK_ROWS = 4096
QUERY_ROWS = 512
_STEP = 256


def pack_vectors(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length: their ids, row numbers and components as binary columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                some = np.flatnonzero(sizes == size)
                for at in range(0, len(some), rows):
                    part = batch.take(pa.array(some[at:at + rows]))
                    columns = [np.asarray(c, np.int64).tobytes() for c in (part.column(0), part.column(1), part.column(2).flatten())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(size)], pa.int32()), *(pa.array([c], pa.binary()) for c in columns)],
                        names=["size", "ids", "rows", "parts"])

    return vectors.mapInArrow(run, "size int, ids binary, rows binary, parts binary")


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def with_pivot_distances(blocks: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Adds ``near`` to packed blocks: the distance of each vector to each pivot of its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for size, ids, parts in zip(*(batch.column(c).to_pylist() for c in ("size", "ids", "parts"))):
                vectors = np.frombuffer(parts, np.int64).reshape(len(ids) // 8, size).astype(float)
                near.append(_distances(vectors, pivots.get(size, np.zeros((0, size)))).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.binary())], names=[*batch.schema.names, "near"])

    return blocks.mapInArrow(run, "size int, ids binary, rows binary, parts binary, near binary")


def best_of_block(queries: np.ndarray, query_rows: np.ndarray, q_near: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  rows: np.ndarray, near: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the places and scores of its ``k`` best vectors of a block, ties to the smaller id.

    ``q_near`` and ``near`` hold distances to the pivots. A vector whose row number is
    the query's own takes no part.
    """
    # Doubles hold whole numbers up to 2**53 exactly; larger scores are computed in integers.
    reach = np.abs(queries).max(initial=0).astype(float) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1])
    exact = reach < 2.0**53
    q, v = queries.astype(float), vectors.astype(float)
    lengths, q_lengths = (v**2).sum(1), (q**2).sum(1)
    found = []
    for i in range(len(q)):
        gap = np.abs(near - q_near[i]).max(axis=1) if near.shape[1] else np.zeros(len(v))
        # The slack covers the rounding of square roots.
        bounds = (lengths + q_lengths[i]) * (0.5 + 1e-9) - gap**2 / 2 + 1
        bounds[rows == query_rows[i]] = -np.inf
        order = np.argsort(-bounds)
        order = order[:np.count_nonzero(np.isfinite(bounds))]
        places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(order), _STEP):
            if len(scores) == k and bounds[order[at]] < scores[-1]:
                break
            some = order[at:at + _STEP]
            new = (v[some] @ q[i]).astype(np.int64) if exact else vectors[some] @ queries[i]
            places, scores = np.concatenate([places, some]), np.concatenate([scores, new])
            best = np.lexsort((rows[places], ids[places], -scores))[:k]
            places, scores = places[best], scores[best]
        found.append((places, scores))
    return found


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` vectors of greatest inner product.

    ``vectors`` holds ``vec_id`` and ``parts``, arrays of whole numbers. Every
    row but the query's own is a candidate, also one that repeats its id or
    vector; vectors of another length than the query's are not. Rows with a
    null id, a null vector or a null component take no part. Each block of
    queries meets each block of vectors once, and a block gives at most ``k``
    rows a query.
    """
    usable = vectors.where("vec_id is not null and parts is not null and not exists(parts, x -> x is null)")
    numbered = cut_lineage(usable.select("vec_id", F.monotonically_increasing_id().alias("row"), "parts"), "vectors")
    queries = numbered.where(is_query)
    pivot_rows = numbered.orderBy(F.xxhash64("vec_id"), "row").limit(PIVOTS).select("parts").collect()
    sizes = {len(r.parts) for r in pivot_rows}
    pivots = {n: np.array([r.parts for r in pivot_rows if len(r.parts) == n], float).reshape(-1, n) for n in sizes}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                size = pair["size"]
                if size != pair["q_size"]:
                    continue
                q_ids, q_rows, ids, rows = (np.frombuffer(pair[c], np.int64) for c in ("q_ids", "q_rows", "ids", "rows"))
                q, v = (np.frombuffer(pair[c], np.int64).reshape(-1, size) for c in ("q_parts", "parts")) if size else (
                    np.zeros((len(q_ids), 0), np.int64), np.zeros((len(ids), 0), np.int64))
                q_near, near = (np.frombuffer(pair[c]).reshape(len(of), -1) for c, of in (("q_near", q), ("near", v)))
                found = best_of_block(q, q_rows, q_near, v, ids, rows, near, k)
                counts = [len(places) for places, _ in found]
                places = np.concatenate([places for places, _ in found])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(q_rows, counts)), pa.array(np.repeat(q_ids, counts)), pa.array(ids[places]),
                    pa.array(rows[places]), pa.array(np.concatenate([s for _, s in found]))],
                    names=["q_row", "query_id", "vec_id", "row", "score"])

    # Every block meets many others, so its distances are stored with it.
    spread = queries.select("vec_id", "row", "parts").repartition(1 + queries.count() // QUERY_ROWS)
    left = cut_lineage(with_pivot_distances(pack_vectors(numbered, BLOCK_ROWS), pivots), "vector-blocks")
    right = cut_lineage(with_pivot_distances(pack_vectors(spread, QUERY_ROWS), pivots), "query-blocks")
    pairs = left.crossJoin(right.select(*[F.col(c).alias(f"q_{c}") for c in right.columns]))
    best = pairs.mapInArrow(run, "q_row bigint, query_id bigint, vec_id bigint, row bigint, score bigint")
    order = Window.partitionBy("q_row").orderBy(F.desc("score"), "vec_id", "row")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, on components scaled to whole numbers."""
    rows = spark.read.parquet(table_path(folder, "embeddings"))
    finite = ("embedding is not null and not exists(embedding, x -> x is null or isnan(x) or "
              "abs(x) = double('infinity'))")
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_products(rows.where(finite).select("vec_id", parts.alias("parts")), F.col("vec_id") % 100 == 0)
