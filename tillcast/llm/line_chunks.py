"""Removal of multi-line passages that repeat across a corpus.

Each text is cut into chunks of lines where a rolling hash over the hashes of
neighbouring lines says so. The cuts depend on the lines alone, so a long
passage is cut alike wherever it stands. Besides, the shortest runs of lines
that reach ``RUN_WORDS`` words are taken from every line on and up to every
line. They cover any passage of that many words to its first and last line,
whatever stands around it. Of the chunks and runs that occur more than once,
all but the first are removed, after their bytes have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.units import strings, text_slices
from tillcast.sources.sinks import cut_lineage
from tillcast.sources.tables import table_path

MIN_LINES = 2
# A line of at least this many words is a passage by itself.
LONG_LINE_WORDS = 50
# A repeated passage of at least this many words goes as a whole.
RUN_WORDS = 50
_DOC, _KEY, _SPANS = "_chunk_doc", "_chunk_key", "_chunk_spans"


def chunk_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, hash) of the chunks that may repeat: two lines or more, or one long line.

    A chunk ends where the rolling hash of a line and the one before it is
    lower than those around it, so two ends are never next to each other.
    Spans count characters and include the line end after the last line, if any.
    """
    spans: list[tuple[int, int, int]] = []
    ends, hashes = [0], []

    def cut() -> None:
        rolling = [_pair_hash(a, b) for a, b in zip([0, *hashes], hashes)]
        start = 0
        for i in range(1, len(hashes) + 1):
            last = i == len(hashes)
            if last or 1 < i and rolling[i - 1] < rolling[i - 2] and rolling[i - 1] <= rolling[i]:
                if i - start >= MIN_LINES:
                    spans.append((ends[start], ends[i], _hash(text[ends[start]:ends[i]].rstrip("\n"))))
                start = i

    for line in text.split("\n"):
        end = min(ends[-1] + len(line) + 1, len(text))
        if line.count(" ") >= LONG_LINE_WORDS - 1:
            cut()
            spans.append((ends[-1], end, _hash(line)))
            ends, hashes = [end], []
        else:
            ends.append(end)
            hashes.append(xxhash.xxh3_64_intdigest(line))
    cut()
    return spans


def run_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, hash) of the shortest runs of lines with ``RUN_WORDS`` words, from each line on and up to each line.

    Runs start and end with a line that holds words. Spans are as in :func:`chunk_spans`.
    """
    spans: list[tuple[int, int, int]] = []
    starts, counts = [], []
    first = total = at = 0
    for line in text.split("\n"):
        end = min(at + len(line) + 1, len(text))
        count = len(line.split())
        if count:
            starts.append(at)
            counts.append(count)
            total += count
            before = first
            while total >= RUN_WORDS:
                total -= counts[first]
                first += 1
            for i in range(before, first) if first > before else range(max(first - 1, 0), first):
                spans.append((starts[i], end, _hash(text[starts[i]:end].rstrip("\n"))))
        at = end
    return spans


def _pair_hash(previous: int, line: int) -> int:
    return xxhash.xxh3_64_intdigest(previous.to_bytes(8, "little"), line)


def _hash(chunk: str) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(chunk)).astype(np.int64))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_slices(strings(batch.column(2))):
            found = [(i, *span) for i, text in enumerate(texts, first)
                     for span in {*chunk_spans(text), *run_spans(text)}]
            rows, starts, ends, hashes = zip(*found) if found else ((), (), (), ())
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(at), batch.column(1).take(at), pa.array(starts, pa.int32()),
                pa.array(ends, pa.int32()), pa.array(hashes, pa.int64())],
                names=[_DOC, _KEY, "start", "end", "hash"])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _cover(starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Places of as few spans as cover the same characters: runs overlap, and each one kept is compared in full."""
    covers = []
    for start, end in zip(starts, ends):
        kept, best, reach = [], None, -1
        for i in np.lexsort((-end, start)).tolist():
            if best is not None and start[i] > reach:
                kept.append(best)
                best, reach = None, end[best]
            if end[i] > (reach if best is None else end[best]):
                best = i
        covers.append(kept if best is None else [*kept, best])
    return pd.Series(covers, dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([[t[s["start"]:s["end"]].rstrip("\n") for s in some] for t, some in zip(texts, spans)], dtype=object)


@F.pandas_udf(T.StringType())
def _cut_out(texts: pd.Series, spans: pd.Series) -> pd.Series:
    kept = []
    for text, some in zip(texts, spans):
        if some is not None and len(some):
            parts, at = [], 0
            for span in sorted(some, key=lambda s: s["start"]):
                parts.append(text[at:span["start"]])
                at = max(at, span["end"])
            text = "".join([*parts, text[at:]]).rstrip("\n")
        kept.append(text)
    return pd.Series(kept, dtype=object)


# Spark would move a filter on the result below it and cut every text twice, with a second worker for each task.
_without = _cut_out.asNondeterministic()


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and ``removed_chunks`` added.

    The occurrence with the smallest ``doc_id`` stays, the earliest within a
    text. Rows equal in ``doc_id`` and ``text`` are one document: they stay or
    change together. Null and empty texts stay as they are, and a text of one
    short line is never touched. A text made up of repeated passages only becomes empty.
    """
    others = [c for c in docs.columns if c not in (_DOC, _KEY, _SPANS, "removed_chunks")]
    keyed = docs.select(*[F.col(f"`{c}`") for c in others], F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(_DOC),
                        F.xxhash64("doc_id", "text").alias(_KEY))
    chunks = cut_lineage(keyed.select(_DOC, _KEY, "text").where("text is not null").mapInArrow(
        _chunks, f"{_DOC} string, {_KEY} bigint, start int, end int, hash bigint"), "line-chunks")
    # The length puts whole numbers in order.
    place = F.struct(F.length(_DOC).alias("length"), F.col(_DOC).alias("doc"), F.col(_KEY).alias("key"), "start", "end")
    repeated = chunks.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # A span that overlaps its first occurrence is no second copy: a line repeated many times keeps one whole run.
    again = chunks.join(repeated, "hash").where(
        (F.col("first.doc") != F.col(_DOC)) | (F.col("first.key") != F.col(_KEY)) | (F.col("start") >= F.col("first.end")))

    def by_document(rows: DataFrame, *more: str) -> DataFrame:
        return rows.groupBy(_KEY, _DOC).agg(F.collect_list(F.struct("start", "end", "hash", *more)).alias(_SPANS))

    covers = cut_lineage(
        by_document(again, "first").withColumn("kept", _cover(f"{_SPANS}.start", f"{_SPANS}.end"))
        .select(_KEY, _DOC, F.inline(F.transform("kept", lambda i: F.col(_SPANS)[i]))), "line-repeats")
    firsts = covers.select("hash", "first").distinct().select(
        F.col("first.key").alias(_KEY), F.col("first.doc").alias(_DOC), "first.start", "first.end", "hash")
    compared = by_document(covers.drop("first").unionByName(firsts))
    cut = keyed.join(compared, [_KEY, _DOC]).select(
        F.explode(F.arrays_zip(F.col(f"{_SPANS}.hash").alias("hash"), _cut("text", _SPANS).alias("piece"))).alias("p"))
    # Different texts with the same hash: hardly ever any.
    different = (cut.groupBy("p.hash").agg(F.min("p.piece").alias("low"), F.max("p.piece").alias("high"))
                 .where("low != high").select("hash"))
    removals = by_document(covers.join(F.broadcast(different), "hash", "left_anti"))
    # Spans that touch or overlap are one removed passage.
    stretches = F.aggregate(
        F.array_sort(_SPANS), F.struct(F.lit(0).alias("n"), F.lit(-1).alias("end")),
        lambda seen, s: F.struct((seen["n"] + F.when(s["start"] > seen["end"], 1).otherwise(0)).alias("n"),
                                 F.greatest(seen["end"], s["end"]).alias("end")), lambda seen: seen["n"])
    return keyed.join(removals, [_KEY, _DOC], "left").select(
        *[_without("text", _SPANS).alias("text") if c == "text" else F.col(f"`{c}`") for c in others],
        F.coalesce(stretches, F.lit(0)).alias("removed_chunks"))


def line_chunks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return drop_repeated_chunks(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without repeated passages; one that consists of nothing else goes."""
    cleaned = drop_repeated_chunks(docs)
    return cleaned.where("removed_chunks = 0 or trim(text) != ''").select(*docs.columns)
