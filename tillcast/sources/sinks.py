"""Writers for per-tenant outputs: CSV folders and Parquet tables partitioned by tenant.

Per-tenant outputs here are small per tenant (one row per day or per shift),
so each tenant is written by one task as one sorted file. Writes use dynamic
partition overwrite: a run replaces the folders of the tenants it writes and
leaves all others in place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KEY = "client_id"
_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def spread_by_tenant(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the rows of a tenant together, for writing a folder per tenant.

    Small tables would otherwise be gathered in one task, which then creates
    the folders of thousands of tenants one after another; a number of
    partitions given outright stays as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns, KEY)


def write_tenant_csv(df: DataFrame, path: str, columns: Sequence[str], order: Sequence) -> None:
    """One folder per tenant (``client_id=<id>``) holding a CSV file with a header, rows sorted by ``order``.

    ``order`` holds column names or expressions over ``columns``.
    """
    (
        spread_by_tenant(df.select(KEY, *columns))
        .sortWithinPartitions(KEY, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy(KEY)
        .csv(path)
    )


def read_tenant_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads folders written by :func:`write_tenant_csv`; empty cells come back as null."""
    return spark.read.schema(schema).option("header", True).csv(path)


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder under the shared checkpoint root and reads it back.

    Later actions start from the written files instead of recomputing the
    plan, and a lost executor costs a re-read rather than a rerun from the
    raw bills. Unlike ``DataFrame.checkpoint`` it computes the plan once.
    """
    from tillcast.session import run_folder

    spark = df.sparkSession
    path = run_folder(spark, f"stage-{name}")
    staged = _STAGED.get()
    if staged is not None:
        staged.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stages_removed(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Removes at the end what :func:`cut_lineage` wrote inside the block.

    For steps whose staged rows nothing reads afterwards: a stream would
    otherwise leave a copy of every batch. The block gets a function like
    :func:`cut_lineage` for results that stay when it ends.
    """
    outer, staged = _STAGED.get(), []

    def keep(df: DataFrame, name: str) -> DataFrame:
        inner = _STAGED.set(outer)
        try:
            return cut_lineage(df, name)
        finally:
            _STAGED.reset(inner)

    token = _STAGED.set(staged)
    try:
        yield keep
    finally:
        _STAGED.reset(token)
        for path in staged:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
