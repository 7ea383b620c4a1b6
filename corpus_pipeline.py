"""From raw documents to training batches: toxic texts, repeated passages and near duplicates go, the rest is packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.line_chunks import drop_repeated_passages
from tillcast.llm.near_duplicates import keep_one_of_each_group
from tillcast.llm.packing import pack_documents
from tillcast.llm.toxicity import drop_toxic
from tillcast.sources.sinks import cut_lineage
from tillcast.sources.tables import table_path

# Each stage takes (spark, docs, folder); all but the last return the columns of the documents table.
STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
