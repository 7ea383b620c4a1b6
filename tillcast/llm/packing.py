"""Batches of texts of similar length with the least padding.

A histogram of all lengths is the only thing that leaves the executors.
Dynamic programming over it places the bucket boundaries that minimise the
padding; inside a bucket, texts fill batches up to a token budget.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.bpe import ByteBpe
from tillcast.llm.units import held_for_run, read_vocabulary, strings, text_slices
from tillcast.sources.sinks import cut_lineage
from tillcast.sources.tables import table_path

BUCKETS = 16
BATCH_TOKENS = 65_536
# Lengths are told apart to about 1 part in 128, which bounds the histogram at 128 bins per doubling.
PRECISION_BITS = 7
LANE_ROWS = 20_000


def add_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Adds ``n_tokens``, the length of the text in tokens of a byte-level BPE vocabulary (0 for null and empty)."""
    shared, this_run = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary)), uuid.uuid4().hex

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = held_for_run(this_run, lambda: ByteBpe(shared.value))
        for texts in batches:
            runs = [bpe.encoder.count(some) for _, some in text_slices(strings(texts))]
            yield pa.array(np.concatenate(runs) if runs else np.zeros(0, np.int64))

    return docs.withColumn("n_tokens", count("text"))


def choose_boundaries(longest: np.ndarray, rows: np.ndarray, buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets with the least total padding.

    ``longest`` and ``rows`` describe the histogram's bins in ascending order:
    the greatest length in a bin and its number of texts. A bucket pads every
    text to the greatest length in it, so the padding of a boundary choice is
    the sum of (boundary x texts) less a constant. ``best[j]`` is the least sum
    for the first ``j`` bins.
    """
    bins = len(longest)
    below = np.concatenate([[0], np.cumsum(rows)]).astype(float)
    best = np.concatenate([[0.0], np.full(bins, np.inf)])
    cut = np.zeros((buckets, bins + 1), int)
    for b in range(buckets):
        following = best.copy()
        cut[b] = np.arange(bins + 1)
        for j in range(1, bins + 1):
            cost = best[:j] + longest[j - 1] * (below[j] - below[:j])
            i = int(np.argmin(cost))
            if cost[i] < following[j]:
                following[j], cut[b, j] = cost[i], i
        best = following
    ends, j = [], bins
    for b in reversed(range(buckets)):
        if cut[b, j] < j:
            ends.append(int(longest[j - 1]))
            j = cut[b, j]
    return sorted(ends)


def length_histogram(lengths: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Greatest length and number of texts of each bin, ascending; a bin holds lengths equal in their leading bits."""
    bits = F.length(F.bin("n_tokens"))
    step = F.greatest(bits - PRECISION_BITS, F.lit(0))
    bins = lengths.groupBy(step.alias("step"), F.floor(F.col("n_tokens") / F.pow(F.lit(2.0), step)).alias("head"))
    found = sorted(tuple(r) for r in bins.agg(F.max("n_tokens"), F.count("*")).select(
        "max(n_tokens)", "count(1)").collect())
    return np.array([f[0] for f in found], np.int64), np.array([f[1] for f in found], np.int64)


def pack_rows(lengths: DataFrame, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assigns every row of ``lengths`` (``doc_id``, ``n_tokens``) to a batch.

    Adds ``bucket_tokens`` (the length to which its batch is padded),
    ``batch`` (an id unique over all buckets), ``slot`` (place in the batch)
    and ``padding``. A batch holds as many texts as fit into ``batch_tokens``
    after padding; a text longer than that has a batch of its own. Empty texts
    form batches without tokens, repeated rows are packed each on their own,
    and an empty table gives no rows.
    """
    longest, rows = length_histogram(lengths)
    ends = choose_boundaries(longest, rows, buckets)
    bucket = F.lit(ends[-1] if ends else 0)
    for end in reversed(ends[:-1]):
        bucket = F.when(F.col("n_tokens") <= end, end).otherwise(bucket)
    # A bucket is dealt out to lanes of bounded size, each packed by one task; only the last batch of a lane is partial.
    lanes = F.lit(1)
    for end, low in zip(ends, [-1, *ends[:-1]]):
        held = int(rows[(longest > low) & (longest <= end)].sum())
        lanes = F.when(F.col("bucket_tokens") == end, max(1, -(-held // LANE_ROWS))).otherwise(lanes)
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("bucket_tokens", F.lit(1))), F.lit(1))
    place = F.row_number().over(Window.partitionBy("bucket_tokens", "_lane").orderBy("n_tokens", "doc_id")) - 1
    return (lengths
            .withColumn("bucket_tokens", bucket.cast("bigint"))
            .withColumn("_lane", F.pmod(F.monotonically_increasing_id(), lanes))
            .withColumn("_place", place)
            .withColumns({
                "batch": F.concat_ws("-", "bucket_tokens", "_lane", F.floor(F.col("_place") / per_batch)),
                "slot": (F.col("_place") % per_batch).cast("int"),
                "padding": F.col("bucket_tokens") - F.col("n_tokens")})
            .drop("_lane", "_place"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Batches for all documents, by their length in tokens."""
    return pack_rows(cut_lineage(add_token_counts(docs.select("doc_id", "text")).select("doc_id", "n_tokens"), "lengths"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training batch of every document."""
    return pack_documents(spark, spark.read.parquet(table_path(folder, "documents")), folder)
