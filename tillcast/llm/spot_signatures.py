"""Document fingerprints from word chains that follow common words.

Wherever an article or a form of "to be" stands, it and the next three content
words form one signature; the set of a text's signatures is its fingerprint.
Navigation and lists hold few such words, so running text decides. Everything
here is column expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources.tables import table_path

# Articles and forms of "to be" in English, French, German and Spanish.
ANCHORS = ("a an the is are was were be le la les un une est sont der die das den dem ein eine ist sind "
           "el los las una es son").split()
# Other common words of the same languages; they are no content words.
FUNCTION_WORDS = ("of to and in for on with by at from that this it as or not de du des et en que qui dans pour par sur "
                  "und zu von mit auf im nicht für sich y se del por con no para").split()
CHAIN = 3
# Set sizes fall into partitions of this ratio; sets two or more apart are less alike than its inverse.
LENGTH_RATIO = 4
BUCKETS = 1 << 17
SEGMENTS = 128
MIN_BUCKET_IDS = 256


def signatures(text: Column) -> Column:
    """Ascending hashes of the distinct signatures; a text without any anchored chain is described by its words."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    content = F.regexp_replace(words, f" (?:{'|'.join(FUNCTION_WORDS)})(?= )", "")
    anchor = "|".join(ANCHORS)
    chains = F.regexp_extract_all(content, F.lit(f" (?:{anchor})(?: (?!(?:{anchor}) )[^ ]+){{1,{CHAIN}}}"), F.lit(0))
    found = F.when(F.size(chains) > 0, chains).otherwise(F.filter(F.split(words, " "), lambda w: w != ""))
    return F.array_sort(F.array_distinct(F.transform(found, lambda s: F.hash(s))))


def length_partition(count: Column) -> Column:
    """Partition of a set by the number of its signatures, on a scale of ``LENGTH_RATIO``."""
    return F.floor(F.log(float(LENGTH_RATIO), F.greatest(count, F.lit(1)))).cast("int")


def likeness(left: Column, right: Column) -> Column:
    """Jaccard likeness of two signature sets.

    Sets whose length partitions are two or more apart cannot reach 1 in
    ``LENGTH_RATIO``; they score 0 without being compared. Two empty sets are equal.
    """
    apart = F.abs(length_partition(F.size(left)) - length_partition(F.size(right))) > 1
    shared = F.size(F.array_intersect(left, right))
    union = F.size(left) + F.size(right) - shared
    return F.when(apart, 0.0).when(union == 0, 1.0).otherwise(shared / union)


def fingerprint(sets: Column) -> Column:
    """The signature set as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(sets, lambda s: F.lower(F.lpad(F.hex(F.expr("4294967295").bitwiseAND(s.cast("bigint"))), 8, "0"))), "")


def id_ranges(docs: DataFrame) -> tuple[Column, Column]:
    """The place of a row in the order of ``doc_id``, and the number of its range, ascending with the place.

    Quantiles of the ids cut the table into ``SEGMENTS`` of about as many rows,
    each of which has ranges of equal width. So a few ids far from the others
    leave the rest spread. There are at most ``BUCKETS`` ranges.
    """
    shares = [i / SEGMENTS for i in range(1, SEGMENTS)]
    low, high, inner = docs.agg(F.min("doc_id"), F.max("doc_id"), F.percentile_approx("doc_id", shares, 20 * SEGMENTS)).first()
    low, high = low or 0, high or 0
    starts = sorted({low - 1, *(inner or [])})
    widths = [max(MIN_BUCKET_IDS, -(-(end - start) // (BUCKETS // SEGMENTS))) for start, end in zip(starts, [*starts[1:], high + 1])]
    place = F.coalesce(F.col("doc_id"), F.lit(low - 1)).cast("decimal(20,0)")
    begins, steps = (F.lit([Decimal(n) for n in numbers]).cast("array<decimal(20,0)>") for numbers in (starts, widths))
    segment = F.size(F.filter(begins, lambda start: start <= place))
    within = F.floor((place - F.element_at(begins, segment)) / F.element_at(steps, segment))
    return place, (segment * BUCKETS + within).cast("bigint")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next higher ``doc_id``; the last row is followed by the first.

    ``doc_id`` is a whole number. Rows are dealt out by ranges of ids, and the
    first row of a range also goes to the range before it. The table of first
    ids is small enough for every executor. A null id comes first, rows of equal
    ids follow one another in the order of their texts.
    """
    place, number = id_ranges(docs)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("_place"), number.alias("_range"))
    heads = rows.groupBy("_range").agg(F.min("_place").alias("_place"))
    everywhere = Window.orderBy("_range")
    last = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("_place", F.coalesce(F.lag("_range").over(everywhere), F.last("_range").over(last)).alias("_before"))
    copies = F.when(F.col("_before").isNotNull(), F.array(
        F.struct(F.col("_range").alias("range"), F.lit(False).alias("extra")),
        F.struct(F.col("_before").alias("range"), F.lit(True).alias("extra")))).otherwise(F.array(
            F.struct(F.col("_range").alias("range"), F.lit(False).alias("extra"))))
    dealt = rows.join(F.broadcast(heads), "_place", "left").select("doc_id", "text", "_place", F.explode(copies).alias("_in"))
    dealt = dealt.select("doc_id", "text", "_place", F.col("_in.range").alias("_range"), F.col("_in.extra").alias("_extra"))
    order = Window.partitionBy("_range").orderBy("_extra", "_place", "text")
    return dealt.withColumn("next_text", F.lead("text").over(order)).where("not _extra").select("doc_id", "text", "next_text")


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and how it takes an edit: its last quarter replaced by the next document's beginning."""
    rows = with_next_text(spark.read.parquet(table_path(folder, "documents")))
    length = F.char_length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - quarter), F.substring("next_text", F.lit(1), quarter))
    rows = rows.select("doc_id", length.cast("bigint").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    sets = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), signatures(F.col("text")).alias("own"),
                       signatures(F.col("edited")).alias("changed"), signatures(F.col("next_text")).alias("following"))
    return sets.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"), length_partition(F.size("own")).alias("length_partition"))
