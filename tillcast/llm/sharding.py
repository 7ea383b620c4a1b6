"""Equal-sized shards by histogram sort.

Rows are ordered by a key that puts equal texts side by side and is otherwise
random. The shard boundaries are found first, on the keys and sizes alone:
each round counts the exact bytes below candidate boundaries (the prefixes of
the key, three more hexadecimal digits a round) and looks closer only where a
boundary is still too far from its target. The rows then move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.session import run_folder
from tillcast.sources.sinks import cut_lineage
from tillcast.sources.tables import table_path

DIGITS = 3
KEY_DIGITS = 48
_KEY, _SIZE, _ORDER = "_shard_key", "_shard_size", "_shard_order"


def text_size(text: Column) -> Column:
    """Bytes of a row: those of its text in UTF-8 (none if null) and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def find_splitters(keys: DataFrame, shards: int, tolerance: float = 0.01) -> list[str]:
    """Keys that cut the rows of ``keys`` (``_shard_key``, ``_shard_size``) into ``shards`` of nearly equal bytes.

    A boundary is accepted when the bytes below it are within ``tolerance`` of
    a shard's size from its target, or when the key has no more digits. The
    driver holds the counts of one round: at most 4,096 per boundary.
    """
    total = keys.agg(F.coalesce(F.sum(_SIZE), F.lit(0))).first()[0]
    if not total:
        return []
    allowed = tolerance * total / shards
    found: dict[int, str] = {}
    # The prefix that holds each open boundary, and the bytes of all keys before that prefix.
    open_at = {i: ("", 0) for i in range(1, shards)}
    for length in range(DIGITS, KEY_DIGITS + DIGITS, DIGITS):
        if not open_at:
            break
        prefixes = sorted({prefix for prefix, _ in open_at.values()})
        counts: dict[str, list[tuple[str, int]]] = {p: [] for p in prefixes}
        rows = keys.where(F.substring(_KEY, 1, length - DIGITS).isin(prefixes))
        for digits, size in sorted(rows.groupBy(F.substring(_KEY, 1, length)).agg(F.sum(_SIZE)).collect()):
            counts[digits[:length - DIGITS]].append((digits, size))
        for i, (prefix, below) in list(open_at.items()):
            target = total * i / shards
            for digits, size in counts[prefix]:
                if below + size >= target:
                    break
                below += size
            ahead = below + size - target
            if min(target - below, ahead) <= allowed or length >= KEY_DIGITS:
                # "~" sorts after every digit: the boundary then lies behind all keys with this prefix.
                found[i] = digits if target - below <= ahead else digits + "~"
                del open_at[i]
            else:
                open_at[i] = digits, below
    return [found[i] for i in sorted(found)]


def shard_rows(docs: DataFrame, shards: int, path: str, tolerance: float = 0.01) -> DataFrame:
    """Writes ``docs`` under ``path``, partitioned into ``shards`` of near-equal text bytes, and returns the rows.

    Adds ``shard`` and ``slot`` (gapless from 0 in each shard) to the columns
    of ``docs``; columns of these names are replaced. Equal texts stay in one
    shard unless their group reaches over a boundary by more than
    ``tolerance`` of a shard. Null and empty texts count one byte, repeated
    rows are kept, and an empty table stays empty.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot", _KEY, _SIZE, _ORDER)
    spread = F.lpad(F.hex(F.xxhash64("doc_id", F.monotonically_increasing_id())), 16, "0")
    keyed = docs.withColumns({
        _KEY: F.concat(F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary")), F.lower(spread)),
        _SIZE: text_size(F.col("text")),
    })
    splitters = find_splitters(cut_lineage(keyed.select(_KEY, _SIZE), "shard-keys"), shards, tolerance)
    shard = sum((F.when(F.col(_KEY) >= s, 1).otherwise(0) for s in splitters), F.lit(0))
    # After the exchange this id counts the rows of a partition in key order from (partition << 33).
    (keyed.repartitionByRange(_KEY).sortWithinPartitions(_KEY)
     .withColumns({"shard": shard.cast("int"), _ORDER: F.monotonically_increasing_id()})
     .drop(_KEY, _SIZE)
     .write.partitionBy("shard").parquet(path))
    stored = spark.read.schema(f"{_ddl(docs)}{_ORDER} bigint, shard int").parquet(path)
    part = F.shiftright(_ORDER, 33)
    parts = stored.groupBy("shard", part.alias("part")).agg(F.min(_ORDER).alias("first"), F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("shard").alias("_s"), F.col("part").alias("_p"), F.col("first").alias("_first"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before"))
    slot = F.col(_ORDER) - F.col("_first") + F.col("_before")
    return (stored.join(offsets, (F.col("shard") == F.col("_s")) & (part == F.col("_p")))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "shard", slot.alias("slot")))


def _ddl(docs: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)


def shard_documents_job(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """All documents in 16 shards of near-equal size, with a checksum of each stored text."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    stored = shard_rows(docs, shards, run_folder(spark, "shards"))
    return stored.select(
        "doc_id", text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
