"""Hard negatives: vectors of other labels that are nearly as alike to an anchor as its own kind.

Vectors are stored by dimension, in blocks. For an anchor, the dimensions are
read in descending order of its own magnitudes, so that a few of them settle
most of each inner product. After every few dimensions, the least and greatest
that the unread ones can still add bound all scores from both sides. Rows that
no longer matter leave the candidates, and only the last ones are scored whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources.sinks import cut_lineage
from tillcast.sources.tables import table_path

BLOCK_ROWS = 8192
ANCHOR_ROWS = 512
# Dimensions read between two looks at the bounds.
STEP = 8
_POSITIVE = "struct<score: bigint, vec_id: bigint, row: bigint>"


def _of_each_size(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Parts of at most ``rows`` rows with ``parts`` of one length: the length, the rows and their components."""
    for batch in batches:
        sizes = batch.column("parts").value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            some = np.flatnonzero(sizes == size)
            for at in range(0, len(some), rows):
                part = batch.take(pa.array(some[at:at + rows]))
                yield int(size), part, np.asarray(part.column("parts").flatten(), np.int64).reshape(part.num_rows, size)


def _binary_row(size: int, **arrays: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"size": pa.array([size], pa.int32())} | {
        name: pa.array([np.ascontiguousarray(a, np.int64).tobytes()], pa.binary()) for name, a in arrays.items()})


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors stored by dimension, with the least and greatest component of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part, parts in _of_each_size(batches, BLOCK_ROWS):
            yield _binary_row(size, ids=part.column("vec_id"), rows=part.column("row"), labels=part.column("label"),
                              dimensions=parts.T, least=parts.min(axis=0), greatest=parts.max(axis=0))

    return vectors.select("vec_id", "row", "label", "parts").mapInArrow(
        run, "size int, ids binary, rows binary, labels binary, dimensions binary, least binary, greatest binary")


def anchor_blocks(anchors: DataFrame) -> DataFrame:
    """Blocks of anchors with the positives found for them so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, part, parts in _of_each_size(batches, ANCHOR_ROWS):
            found = part.column("positives")
            flat = found.flatten()
            yield _binary_row(size, a_ids=part.column("vec_id"), a_rows=part.column("row"), a_labels=part.column("label"), anchors=parts,
                              found=found.value_lengths(), p_scores=flat.field("score"), p_ids=flat.field("vec_id"), p_rows=flat.field("row"))

    return anchors.select("vec_id", "row", "label", "parts", "positives").mapInArrow(
        run, "size int, a_ids binary, a_rows binary, a_labels binary, anchors binary, found binary, p_scores binary, "
             "p_ids binary, p_rows binary").withColumnRenamed("size", "a_size")


def vertical_scan(anchor: np.ndarray, dimensions: np.ndarray, least: np.ndarray, greatest: np.ndarray, candidates: np.ndarray,
                  needed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The places among ``candidates`` (a bitmap) that stay ``needed`` to the end, and their inner products with ``anchor``.

    ``needed`` gets a lower and an upper bound of the score of every candidate left.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * least, anchor * greatest])[:, order]
    unread_low, unread_high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
    places = np.flatnonzero(candidates)
    scores = np.zeros(len(places), anchor.dtype)
    for at in range(0, len(order), STEP):
        some = order[at:at + STEP]
        read = dimensions[some] if len(places) == dimensions.shape[1] else dimensions[np.ix_(some, places)]
        scores = scores + anchor[some] @ read
        rest = min(at + STEP, len(order))
        keep = needed(scores + unread_low[rest], scores + unread_high[rest])
        places, scores = places[keep], scores[keep]
        if not len(places):
            break
    return places, scores


def _first(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((rows[places], ids[places], -scores))[:k]


def _kth_greatest(values: np.ndarray, k: int):
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else None


def _reaching(bound: np.ndarray, least) -> np.ndarray:
    return np.ones(len(bound), bool) if least is None else bound >= least


def _scan_pairs(anchors: DataFrame, blocks: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Runs ``search`` for every anchor of every pair of blocks; it returns columns of equal length for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                pair = {name: batch.column(name)[at] for name in batch.schema.names}
                size = pair.pop("size").as_py()
                if size != pair.pop("a_size").as_py():
                    continue
                a = {name: np.frombuffer(value.as_buffer(), np.int64) for name, value in pair.items()}
                vectors, anchor_rows = a["dimensions"].reshape(size, len(a["ids"])), a["anchors"].reshape(len(a["a_ids"]), size)
                # Doubles hold whole numbers up to 2**53 exactly and multiply faster; greater scores are computed in integers.
                reach = float(np.abs(vectors).max(initial=0)) * float(np.abs(anchor_rows).max(initial=0)) * max(size, 1)
                kind = np.float64 if reach < 2.0**53 else np.int64
                scanned = [x.astype(kind) for x in (vectors, a["least"], a["greatest"])]
                ends = np.cumsum(a["found"])
                for i, anchor in enumerate(anchor_rows.astype(kind)):
                    positives = slice(ends[i] - a["found"][i], ends[i])
                    for columns in search(a, i, positives, lambda allowed, needed: vertical_scan(anchor, *scanned, allowed, needed)):
                        yield pa.RecordBatch.from_arrays([pa.array(np.asarray(c, np.int64)) for c in columns], names=names)

    names = [part.split()[0] for part in schema.split(", ")]
    return blocks.crossJoin(anchors).mapInArrow(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its best ``positives`` the best ``negatives`` that are nearly as alike as the positive.

    ``vectors`` holds ``vec_id`` and ``label`` (whole numbers) and ``parts``, arrays
    of whole numbers; other columns are ignored. A row's score is its inner product
    with the anchor, higher ones come first, ties by smaller ``vec_id``. Positives are
    the first other rows of the anchor's label; negatives of a positive are the first
    rows of other labels that score at least ``percent`` hundredths of it and no more
    than it. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null in any of the three columns or in ``parts`` take no part, and
    vectors of another length than the anchor's are no candidates. Repeated rows are
    candidates each on their own. Positives with a negative score have no negatives.
    Scores must fit 64 bits. An empty table gives no rows. Each block of anchors
    meets each block of vectors, and a pair of blocks gives a fixed number of rows
    for an anchor at most.
    """
    usable = "vec_id is not null and label is not null and parts is not null and not exists(parts, x -> x is null)"
    numbered = cut_lineage(vectors.select(
        F.col("vec_id").cast("bigint"), F.monotonically_increasing_id().alias("row"), F.col("label").cast("bigint"), "parts",
        is_anchor.alias("is_anchor")).where(usable), "labelled-vectors")
    blocks = cut_lineage(vector_blocks(numbered), "vector-blocks")
    anchors = numbered.where("is_anchor")
    pieces = 1 + anchors.count() // ANCHOR_ROWS

    def same_label(a: dict, i: int, _: slice, scan: Callable) -> Iterator[tuple]:
        others = (a["labels"] == a["a_labels"][i]) & (a["rows"] != a["a_rows"][i])
        places, scores = scan(others, lambda low, high: _reaching(high, _kth_greatest(low, positives)))
        best = _first(places, scores, a["ids"], a["rows"], positives)
        if len(best):
            yield np.full(len(best), a["a_rows"][i]), a["ids"][places[best]], a["rows"][places[best]], scores[best]

    def other_labels(a: dict, i: int, of_anchor: slice, scan: Callable) -> Iterator[tuple]:
        tops, ids, rows = (a[name][of_anchor] for name in ("p_scores", "p_ids", "p_rows"))
        some = tops >= 0
        if not some.any():
            return
        bottoms = -(-percent * tops // 100)
        low_end, low_top, high_end = bottoms[some].min(), tops[some].min(), tops.max()

        def needed(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            # Enough rows that surely lie below all positives rule out whatever surely scores less than they do.
            settled = _kth_greatest(low[high <= low_top], negatives)
            return (high >= low_end) & (low <= high_end) & _reaching(high, settled)

        places, scores = scan(a["labels"] != a["a_labels"][i], needed)
        for top, bottom, positive_id, positive_row in zip(tops, bottoms, ids, rows):
            inside = (scores >= bottom) & (scores <= top)
            best = _first(places[inside], scores[inside], a["ids"], a["rows"], negatives)
            if len(best):
                yield (*(np.full(len(best), x) for x in (a["a_rows"][i], a["a_ids"][i], positive_row, positive_id, top)),
                       a["ids"][places[inside][best]], a["rows"][places[inside][best]], scores[inside][best])

    unpaired = anchor_blocks(anchors.withColumn("positives", F.expr(f"cast(array() as array<{_POSITIVE}>)")).repartition(pieces))
    found = _scan_pairs(unpaired, blocks, same_label, "a_row bigint, vec_id bigint, row bigint, score bigint")
    order = Window.partitionBy("a_row").orderBy(F.desc("score"), "vec_id", "row")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).groupBy(F.col("a_row").alias("row")).agg(
        F.collect_list(F.struct("score", "vec_id", "row")).alias("positives"))
    paired = anchor_blocks(cut_lineage(anchors.join(best, "row"), "anchors-with-positives").repartition(pieces))
    near = _scan_pairs(paired, blocks, other_labels, "a_row bigint, anchor_id bigint, p_row bigint, positive_id bigint, "
                       "positive_score bigint, negative_id bigint, row bigint, negative_score bigint")
    order = Window.partitionBy("a_row", "p_row").orderBy(F.desc("negative_score"), "negative_id", "row")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, on components scaled to whole numbers.

    Every seventh label is moved on by one first, which gives labels that do not
    follow from the vectors alone.
    """
    rows = spark.read.parquet(table_path(folder, "embeddings"))
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.where(finite).select("vec_id", label.alias("label"), parts.alias("parts")), F.col("vec_id") % 100 == 0)
