"""Mixing the sources of a corpus to target weights by weighted sampling without replacement.

Every text gets an exponential random number divided by its quality weight.
Read in ascending order, these keys draw the texts of a source one after the
other, good ones earlier. A source whose target exceeds its size is taken
whole as often as it fits; the rest of its budget is filled in the order of
the keys. No source is ever sorted as a whole: sizes are summed over ranges of
keys, and only the range in which a budget ends is looked at more closely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources.sinks import cut_lineage
from tillcast.sources.tables import table_path

# Weights of the sources in the order of their names, starting over after the last.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MOST_EPOCHS = 3
SEED = 17
# Weights of texts that were judged good or bad; all others have weight 1.
GOOD, BAD = 2.0, 0.5
WORD = r"[^\x20\x09-\x0D]+"

# Keys have 48 bits. Sizes are first summed over ranges of keys that are equal in all but the last 32 bits.
_LAST_KEY, _RANGE_BITS = 1 << 48, 32
_SOURCE = "_source"
_SPAN = "struct<from: bigint, to: bigint, most: double>"


def mix_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """Adds ``target`` to ``sizes``, one row per source with ``source`` and ``source_size``.

    The sources share the sum of all sizes by their weights. No target exceeds
    ``most`` times its source's size; what is above goes to the others by weight.
    The sources at this limit are those of the least size for their weight, so one
    pass in that order finds the level at which the others share the rest.
    Weights are set by hand, so there are few sources and one task sees all of them.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    at = (F.row_number().over(by_name) - 1) % len(weights)
    listed = sizes.withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), at))
    order = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").isNull(), "source")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    at_limit = F.coalesce(F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    weight_left = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = listed.withColumn("_level", (F.sum("source_size").over(whole) - at_limit) / weight_left)
    target = F.least(F.col("source_size") * float(most), F.max("_level").over(whole) * F.col("_weight"))
    return levels.withColumn("target", target).drop("_weight", "_level")


def sampling_key(draw: Column, quality: Column) -> Column:
    """A whole number that is the smaller the earlier a text is drawn, from a random 64-bit number.

    It grows with the exponential random number divided by the quality weight.
    """
    uniform = (F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)
    return F.floor((1 - F.pow(uniform, 1 / quality)) * float(_LAST_KEY - 1))


def _ends(sums: DataFrame, part: str) -> DataFrame:
    """For each source the first ``part`` at which ``left`` no longer suffices (null: none), and what those before it use."""
    up_to = F.sum("held").over(Window.partitionBy(_SOURCE).orderBy(part))
    fits = F.col("up_to") <= F.col("left")
    return sums.withColumn("up_to", up_to).groupBy(_SOURCE, "left").agg(
        F.min(F.when(~fits, F.col(part))).alias(part), F.coalesce(F.max(F.when(fits, F.col("up_to"))), F.lit(0)).alias("used"))


def _draw(texts: DataFrame, budgets: DataFrame) -> DataFrame:
    """Draws texts in the order of their keys while they fit the ``left`` words of their source.

    Where a text no longer fits, the next pass goes on behind it with the texts short
    enough, until the gap is below a thousandth of the target or no text fits it. Each
    pass adds to ``spans`` a range of keys and the greatest size that was drawn from it.
    """
    state = budgets.select(_SOURCE, "target", F.col("rest").alias("left"), F.lit(0).cast("bigint").alias("start"),
                           F.expr(f"cast(array() as array<{_SPAN}>)").alias("spans"))
    unfinished = f"start < {_LAST_KEY} and left > target / 1000"
    while not state.where(unfinished).isEmpty():
        fitting = texts.join(state.where(unfinished).select(_SOURCE, "left", "start"), _SOURCE).where(
            "size > 0 and size <= left and key >= start")
        ranges = _ends(fitting.groupBy(_SOURCE, "left", F.shiftright("key", _RANGE_BITS).alias("range"))
                       .agg(F.sum("size").alias("held")), "range")
        inside = (fitting.drop("left").join(ranges.select(_SOURCE, "range", (F.col("left") - F.col("used")).alias("left")), _SOURCE)
                  .where(F.shiftright("key", _RANGE_BITS) == F.col("range")))
        keys = _ends(inside.groupBy(_SOURCE, "left", "key").agg(F.sum("size").alias("held")), "key")
        after = state.join(ranges.select(_SOURCE, "used"), _SOURCE, "left").join(
            keys.select(_SOURCE, F.col("key").alias("end"), F.col("used").alias("used_inside")), _SOURCE, "left")
        end = F.coalesce("end", F.lit(_LAST_KEY))
        span = F.struct(F.col("start").alias("from"), end.alias("to"), F.col("left").alias("most"))
        used = F.coalesce("used", F.lit(0)) + F.coalesce("used_inside", F.lit(0))
        state = cut_lineage(after.select(
            _SOURCE, "target", (F.col("left") - used).alias("left"), F.when(F.expr(unfinished), end).otherwise(F.col("start")).alias("start"),
            F.when(F.expr(unfinished), F.concat("spans", F.array(span))).otherwise(F.col("spans")).alias("spans")), "drawn-texts")
    return state.select(_SOURCE, "left", "spans")


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, weights: Sequence[float] = SOURCE_WEIGHTS,
                most: int = MOST_EPOCHS, seed: int = SEED) -> DataFrame:
    """How many words of every text of ``docs`` a mix with target weights takes.

    Returns ``doc_id``, ``source``, ``size`` (words of the text, parted by ASCII
    white space; 0 for null), ``source_size``, ``target`` and ``taken``, one row per
    row of ``docs``. ``taken`` is a multiple of ``size``: texts are never cut. Each
    source gives as many whole passes as fit its target, then texts in the order of
    their keys, passing over those too long for what is left, and last the one text
    that closes the remaining gap best. A target is missed by half of the longest
    text of its source at most, and mostly by a few words.
    ``quality`` (``doc_id``, ``weight``, both unique and positive) makes texts more
    or less likely in that last pass; texts without a row there weigh 1.

    A null ``source`` is a source of its own and the last one. Rows equal in id and
    text have equal keys and are taken alike, so many copies of one row can miss a
    target by their joint size. The same rows and ``seed`` always give the same mix.
    Sources without words have a target of 0, and an empty table gives no rows.
    """
    sized = cut_lineage(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias(_SOURCE)), "text-sizes")
    weight = F.lit(1.0)
    if quality is not None:
        sized = sized.join(quality.select("doc_id", F.col("weight").cast("double")), "doc_id", "left")
        weight = F.coalesce("weight", weight)
    texts = cut_lineage(sized.select("doc_id", "source", "size", _SOURCE, sampling_key(F.col("draw"), weight).alias("key")),
                        "sampling-keys")
    sources = texts.groupBy(_SOURCE).agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = cut_lineage(mix_targets(sources, weights, most).withColumn("passes", passes)
                          .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "source-budgets")

    # What belongs to sources is stored before it meets the texts, so that its size is known and a large source isn't shuffled.
    plan = cut_lineage(budgets.drop("source").join(_draw(texts.select(_SOURCE, "key", "size"), budgets), _SOURCE), "source-plans")
    drawn = F.exists("spans", lambda s: (F.col("key") >= s["from"]) & (F.col("key") < s["to"]) & (F.col("size") <= s["most"]))
    planned = texts.join(plan, _SOURCE).withColumn("times", F.col("passes") + drawn.cast("int"))
    gap = F.abs(F.col("left") - F.col("size"))
    last = cut_lineage(planned.where((F.col("times") == F.col("passes")) & (gap < F.col("left"))).groupBy(_SOURCE).agg(
        F.min(F.struct(gap.alias("gap"), "key"))["key"].alias("last")), "last-texts")
    times = F.col("times") + F.coalesce((F.col("key") == F.col("last")).cast("int"), F.lit(0))
    return planned.join(last, _SOURCE, "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * times).cast("bigint").alias("taken"))


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents, in which those labelled as good are drawn before those labelled as bad."""
    labels = spark.read.parquet(table_path(folder, "labels")).groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    quality = labels.where("quality is not null").select("doc_id", F.when(F.col("quality") >= 0.5, GOOD).otherwise(BAD).alias("weight"))
    return mix_sources(spark.read.parquet(table_path(folder, "documents")), quality)
