"""Token ids as Arrow files of equal-length sequences with masks.

Documents are encoded in ascending id order and their ids, each document
closed by an end id, run on from sequence to sequence. A file holds one range
of documents as record batches of fixed-size lists, so sequence ``k`` is found
by arithmetic and read without copying; the last sequence of a file is padded
and its mask tells ids from padding. An index table names the place of every
document.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.storage import shared_uri
from tillcast.llm.units import held_for_run, library_encoder, read_vocabulary, text_slices
from tillcast.sources.sinks import cut_lineage
from tillcast.sources.tables import table_path

SEQUENCE = 2048
BATCH_SEQUENCES = 64
END_ID = 2


def _schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length))])


class _SequenceWriter:
    """Cuts a stream of ids into fixed-size sequences and writes them in batches of ``BATCH_SEQUENCES``."""

    def __init__(self, stream, length: int, id_type: pa.DataType):
        self._length, self._id_type = length, id_type
        self._schema = _schema(length, id_type)
        self._file = ipc.new_file(stream, self._schema)
        self._left = np.zeros(0, id_type.to_pandas_dtype())

    def _write(self, ids: np.ndarray, used: int) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
                   for values in (ids, np.arange(len(ids)) < used)]
        self._file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self._schema))

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self._left, ids.astype(self._left.dtype)])
        step = self._length * BATCH_SEQUENCES
        whole = len(ids) - len(ids) % step
        for at in range(0, whole, step):
            self._write(ids[at:at + step], step)
        self._left = ids[whole:]

    def close(self) -> None:
        if len(self._left):
            self._write(np.pad(self._left, (0, -len(self._left) % self._length)), len(self._left))
        self._file.close()


class SequenceFile:
    """Random access to a file of sequences; on a local disk the arrays are views of the mapped file."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        local = isinstance(system, fs.LocalFileSystem)
        self._reader = ipc.open_file(pa.memory_map(path) if local else system.open_input_file(path))
        self.length = self._reader.schema.field("ids").type.list_size
        self._last = -1, np.zeros(0, np.uint16)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch, row = divmod(number, BATCH_SEQUENCES)
        ids, mask = self._reader.get_batch(batch).columns
        return ids[row].values.to_numpy(), mask[row].values.to_numpy(zero_copy_only=False)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file's id stream."""
        step, parts = self.length * BATCH_SEQUENCES, []
        while count > 0:
            batch, at = divmod(start, step)
            if self._last[0] != batch:
                self._last = batch, self._reader.get_batch(batch).column(0).flatten().to_numpy()
            part = self._last[1][at:at + count]
            if not len(part):
                raise ValueError("the file ends before the requested ids")
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return np.concatenate(parts) if parts else np.zeros(0, np.uint16)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, length: int = SEQUENCE,
                      end_id: int = END_ID) -> DataFrame:
    """Encodes every text, writes the sequence files under ``folder`` and returns the index of documents.

    The index has ``doc_id``, ``file``, ``file_start`` (position of the first
    id in the file), ``start`` (ids of all documents before it) and
    ``n_tokens`` with the end id. Null texts count as empty and hold the end id
    alone; a null ``doc_id`` comes first and repeated ids follow one another.
    An empty table gives no files and an empty index. ``folder`` is a URI that
    all executors reach. A task that runs again writes new files under
    other names, and the index names those of the successful attempts.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    this_run = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = json.loads(shared.value)
        ids_fit = max(max(content["model"]["vocab"].values()), end_id) < 1 << 16
        encoder = held_for_run(this_run, lambda: library_encoder(shared.value))
        position, writer, stream = 0, None, None
        system, path = fs.FileSystem.from_uri(folder)
        name = f"sequences-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for first, texts in text_slices(batch.column(1).to_pylist()):
                if writer is None:
                    system.create_dir(path, recursive=True)
                    stream = system.open_output_stream(f"{path}/{name}")
                    writer = _SequenceWriter(stream, length, pa.uint16() if ids_fit else pa.uint32())
                ids, counts = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                writer.add(ids)
                starts = position + np.cumsum(counts) - counts
                position += int(counts.sum())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)), pa.array([name] * len(texts)),
                    pa.array(starts), pa.array(counts)], names=["doc_id", "file", "file_start", "n_tokens"])
        if writer is not None:
            writer.close()
            stream.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = cut_lineage(ordered.mapInArrow(
        run, f"doc_id {id_type}, file string, file_start bigint, n_tokens bigint"), "token-index")
    # One row per file: ids are in ascending order across files, so the files' sizes give the global positions.
    files = index.groupBy("file").agg(F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("first"),
                                      F.max(F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("last"),
                                      F.sum("n_tokens").alias("size"))
    before = Window.orderBy("first", "last", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return index.join(files, "file").select(
        "doc_id", F.concat(F.lit(folder + "/"), "file").alias("file"), "file_start",
        (F.col("before") + F.col("file_start")).alias("start"), "n_tokens")


def read_document_ids(index: DataFrame) -> DataFrame:
    """Adds ``ids`` (little-endian unsigned 32-bit integers), read from the sequence files, to rows of the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: tuple[str, SequenceFile] | None = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part, found = batch.slice(at, 1000), []
                for uri, start, count in zip(*(part.column(c).to_pylist() for c in ("file", "file_start", "n_tokens"))):
                    if opened is None or opened[0] != uri:
                        opened = uri, SequenceFile(uri)
                    found.append(opened[1].ids(start, count).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.binary())],
                                                 names=[*part.schema.names, "ids"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(run, f"{fields}, ids binary")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token sequence files and returns a checksum of each, read back from the files."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    index = write_token_files(docs, shared_uri(spark, "token-files"))
    return read_document_ids(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
