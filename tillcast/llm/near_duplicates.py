"""Groups of near-duplicate texts by an exact join on the Jaccard likeness of their word shingles.

Texts with equal shingle sets form one class and are compared once. A set is cut
into somewhat more parts than two alike sets can differ in shingles, so alike
sets have whole parts in common. Each set is listed under its largest parts.
Unlike texts share common shingles, and more of them the larger the corpus, but
hardly ever a whole part.

Large groups are joined without comparing all pairs. The sets with a part in
common are first compared with the most typical of them, their hub; after that
only sets of different groups still need a comparison. Many variants of one text
share nearly all their shingles and still are not alike. They are told apart by
what sets them off from their hub: two sets that are alike also share part of
their differences to any third set, and few variants share those.

A small sketch of each set shows of most unlike pairs how unlike they are at
least. Only the texts of the other pairs are fetched and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.units import strings, text_slices
from tillcast.sources.sinks import cut_lineage, stages_removed
from tillcast.sources.tables import table_path

# Below this percentage alike sets may differ in so many shingles that parts would be empty; single shingles are used there.
PARTS_FROM = 70
# The most common shingles of the variants, whose counts order their differences: a list of fixed size, so that every
# worker can hold it. Shingles outside it count as rare. It steers the amount of work only, never the result.
COMMON = 200_000
# From this many variants of one text on, describing each by its differences is cheaper than comparing their sketches in
# pairs.
MANY_VARIANTS = 100
# Sets less alike than this to their reference have few of its shingles, so their differences to it would say little.
VARIANT_PERCENT = 50
# The filter of wanted rows has this many words of 64 bits, 2 MB whatever the size of the corpus.
FILTER_WORDS = 1 << 18
# Sets that a task keeps at hand, since the same text is compared with many others in a row.
REMEMBERED = 64
# Places of a set's parity sketch, in 64-bit words: 128 bytes, where a text has thousands.
PARITY_BITS = 1024
_ROW = "_near_row"


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Ascending hashes of the distinct runs of ``words`` words; a shorter text is one run, an empty one has none.

    Words are parted by ASCII white space, and only A-Z are lower-cased.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.int64)
    size = min(words, len(found))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    runs = np.full(len(found) - size + 1, len(found) if len(found) < words else words, np.uint64)
    for i in range(size):
        runs = (runs ^ hashes[i:len(found) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs.view(np.int64))


def parity_sketch(found: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` places whether an odd number of the shingles fall on it.

    Shingles that two sets share cancel out, so their sketches differ in no more
    places than the sets differ in shingles.
    """
    odd = np.bincount(found & (PARITY_BITS - 1), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def part_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two different sets have one in common if they are at least ``percent`` alike.

    Sets are cut by ranges of their hashes. The number of parts belongs to a range
    of sizes, up to a power of two, that the smaller set of a pair falls into, so
    a set may be cut in two ways. If two sets differ in ``d`` shingles, all but ``d``
    parts are equal, and one of these is among the first ``d + 1`` of both sets in any
    order that both keep to. The largest parts come first: few other sets hold them.
    """
    size, keys = len(found), [np.zeros(0, np.int64)]
    least = -(-percent * size // 100)
    if percent < PARTS_FROM:
        return found[:size - least + 1]
    hashes = found.view(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
    for power in range((least - 1).bit_length(), (size - 1).bit_length() + 1):
        top = 1 << power
        most = (100 - percent) * top // percent
        differing = (100 - percent) * size // percent if size <= top else (100 - percent) * (size + top) // (100 + percent)
        if not differing:
            continue
        parts = most + 3 + most // 8
        numbers = np.arange(parts, dtype=np.uint64)
        starts = np.searchsorted(hashes + np.uint64(1 << 63), numbers * np.uint64((1 << 64) // parts + 1))
        ends = np.append(starts[1:], size)
        mixed = (sums[ends] - sums[starts] + np.uint64(power)) * np.uint64(0x9E3779B97F4A7C15) + numbers
        mixed ^= mixed >> np.uint64(29)
        keys.append(mixed[np.lexsort((mixed, starts - ends))[:differing + 1]].view(np.int64))
    return np.concatenate(keys)


def _common_shingles(docs: DataFrame, words: int) -> DataFrame:
    """Shingles that several texts of one slice share, with the number of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(strings(batch.column(0))):
                found, counts = np.unique(np.concatenate([shingle_set(t, words) for t in set(texts)]), return_counts=True)
                often = counts > 2
                yield pa.RecordBatch.from_arrays([pa.array(found[often]), pa.array(counts[often])],
                                                 names=["shingle", "texts"])

    return docs.select("text").mapInArrow(run, "shingle bigint, texts bigint").groupBy("shingle").agg(
        F.sum("texts").alias("texts"))


def _share_counts(docs: DataFrame, words: int) -> Broadcast:
    """The ``COMMON`` most common shingles in ascending order and the number of texts with each, on every worker."""
    common = _common_shingles(docs, words).orderBy(F.desc("texts"), "shingle").limit(COMMON).toPandas()
    common = common.sort_values("shingle")
    return docs.sparkSession.sparkContext.broadcast((common["shingle"].to_numpy(), common["texts"].to_numpy()))


def _counts(found: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many texts hold each shingle of ``found``, 0 for rare ones."""
    shingles, texts_with = common
    if not len(shingles):
        return np.zeros(len(found), np.int64)
    at = np.minimum(np.searchsorted(shingles, found), len(shingles) - 1)
    return np.where(shingles[at] == found, texts_with[at], 0)


def _signatures(keyed: DataFrame, words: int, percent: int) -> DataFrame:
    """For each row the size and hash of its shingle set, the keys of its parts and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(strings(batch.column(2))):
                sizes, classes, keys, parities = [], [], [], []
                for text in texts:
                    found = shingle_set(text, words)
                    sizes.append(len(found))
                    classes.append(xxhash.xxh3_64_intdigest(found.tobytes()))
                    keys.append(part_keys(found, percent) if len(found) else found)
                    parities.append(parity_sketch(found))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)), batch.column(1).slice(start, len(texts)),
                    pa.array(sizes, pa.int64()), pa.array(np.array(classes, np.uint64).view(np.int64)),
                    pa.array(keys, pa.list_(pa.int64())), pa.array(parities, pa.list_(pa.int64()))],
                    names=["doc_id", _ROW, "n_shingles", "class", "keys", "parity"])

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.select("doc_id", _ROW, "text").mapInArrow(
        run, f"doc_id {kind}, {_ROW} bigint, n_shingles bigint, class bigint, keys array<bigint>, parity array<bigint>")


def _maybe_in(keys: DataFrame) -> Callable[[Column], Column]:
    """A test that every row key of ``keys`` passes, and few others: one bit for each key in a list of fixed size."""
    words = keys.groupBy(F.pmod(F.shiftright(_ROW, 6), F.lit(FILTER_WORDS)).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({_ROW} & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(FILTER_WORDS, np.int64)
    bits[words["at"].to_numpy(np.int64)] = words["bits"]
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def passes(rows: pd.Series) -> pd.Series:
        rows = rows.to_numpy(np.int64)
        return pd.Series((shared.value[(rows >> 6) % FILTER_WORDS] >> (rows & 63)) & 1 == 1)

    return passes


def _texts(keyed: DataFrame, pairs: DataFrame, classes: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(``class``, ``text``) of one row of each class in ``pairs``; those in ``known`` are taken from there.

    Most texts are in no pair; they are dropped before the others are shuffled.
    """
    named = pairs.select(F.col("a").alias("class")).union(pairs.select(F.col("b").alias("class"))).distinct()
    if known is not None:
        named = named.join(known.select("class"), "class", "left_anti")
    wanted = cut_lineage(classes.select("class", _ROW).join(named, "class"), "compared-classes")
    texts = cut_lineage(keyed.select(_ROW, "text").where(_maybe_in(wanted)(_ROW)).join(wanted, _ROW).select("class", "text"), "compared-texts")
    return texts if known is None else known.union(texts)


def _with_texts(pairs: DataFrame, texts: DataFrame, one: str, two: str) -> DataFrame:
    """``pairs`` with the texts ``x`` and ``y`` of the classes in columns ``one`` and ``two``."""
    joined = pairs
    for side, name in ((one, "x"), (two, "y")):
        # Texts that no pair names are left out before the others are shuffled.
        named = texts.join(pairs.select(F.col(side).alias("class")).distinct(), "class", "left_semi").dropDuplicates(["class"])
        joined = joined.join(named.select(F.col("class").alias(side), F.col("text").alias(name)), side)
    return joined


def _alike(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are at least ``percent`` alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        set_of = lru_cache(maxsize=REMEMBERED)(lambda text: shingle_set(text, words))
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                both = np.concatenate([set_of(x.as_py()), set_of(y.as_py())])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_texts(pairs, texts, "a", "b").select("a", "b", "x", "y").mapInArrow(run, "a bigint, b bigint")


def _candidates(matches: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs of ``matches`` whose sizes allow alike sets."""
    return matches.where(f"least(n_a, n_b) * 100 >= greatest(n_a, n_b) * {percent}").select("a", "b").distinct()


def _maybe_alike(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) without those whose sketches show that they are less than ``percent`` alike.

    The texts of the others need not be fetched.
    """
    for side in "ab":
        pairs = pairs.join(classes.select(
            F.col("class").alias(side), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}")), side)
    apart = "aggregate(zip_with(parity_a, parity_b, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"
    return pairs.where(f"{apart} * {100 + percent} <= {100 - percent} * (n_a + n_b)").select("a", "b")


def _references(open_keys: DataFrame, classes: DataFrame) -> DataFrame:
    """(``class``, ``ref``): for each set the most typical of the hubs under its keys.

    A set that is no variant of it stands for itself.
    """
    hubs = open_keys.groupBy("key").agg(F.max(F.struct("typical", "class")).alias("hub"))
    refs = cut_lineage(open_keys.join(hubs, "key").groupBy("class").agg(F.max("hub").alias("hub")).select(
        "class", F.col("hub.class").alias("ref")), "hubs-of-classes")
    variants = cut_lineage(_maybe_alike(refs.select(F.col("class").alias("a"), F.col("ref").alias("b")), classes, VARIANT_PERCENT)
                           .select(F.col("a").alias("class"), F.col("b").alias("ref")), "variants")
    return refs.select("class").join(variants, "class", "left").select(
        "class", F.coalesce("ref", "class").alias("ref"))


def _across_references(open_keys: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of sets with different references, by their keys.

    References are paired before their members, so members of one reference never meet,
    and only where some of their members have sizes that allow alike sets.
    """
    refs = open_keys.groupBy("key", "ref").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    one, two = (refs.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("ref", "least", "most"))) for side in "ab")
    crossed = one.join(two, "key").where(
        f"ref_a < ref_b and most_a * 100 >= least_b * {percent} and most_b * 100 >= least_a * {percent}").select("key", "ref_a", "ref_b")
    for side in "ab":
        crossed = crossed.join(open_keys.select(
            "key", F.col("ref").alias(f"ref_{side}"), F.col("class").alias(side), F.col("n").alias(f"n_{side}"),
            F.col("grp").alias(f"g_{side}")), ["key", f"ref_{side}"])
    return _candidates(crossed.where("g_a != g_b"), percent)


def _in_pairs(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of ``members`` (``class``, ``ref``, ``grp``) with one reference, each listed once."""
    sized = members.join(classes.select("class", "n"), "class")
    one, two = (sized.select("ref", *(F.col(c).alias(to) for c, to in (("class", side), ("n", f"n_{side}"), ("grp", f"g_{side}"))))
                for side in "ab")
    return _candidates(one.join(two, "ref").where("a < b and g_a != g_b"), percent)


def _differences(members: DataFrame, texts: DataFrame, words: int, percent: int, common: Broadcast) -> DataFrame:
    """For each of ``members`` (``class``, ``ref``, ``grp``) what sets it off from its reference.

    ``apart`` counts the shingles that only one of the two holds and ``n`` those
    of the set. ``rarest`` lists as many of the former as a set alike to this one
    can lack, and one more: first its own, the rarest leading, then those it lacks,
    the most common leading, because few other sets lack them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        set_of = lru_cache(maxsize=REMEMBERED)(lambda text: shingle_set(text, words))
        for batch in batches:
            sizes, apart, rarest = [], [], []
            for x, y in zip(batch.column(3), batch.column(4)):
                x, y = set_of(x.as_py()), set_of(y.as_py())
                own, lacking = np.setdiff1d(x, y, assume_unique=True), np.setdiff1d(y, x, assume_unique=True)
                own = own[np.argsort(_counts(own, common.value), kind="stable")]
                lacking = lacking[np.argsort(-_counts(lacking, common.value), kind="stable")]
                sizes.append(len(x))
                apart.append(len(own) + len(lacking))
                rarest.append(np.concatenate([own, lacking])[:(100 - percent) * len(x) // percent + 1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sizes, pa.int64()), pa.array(apart, pa.int64()), pa.array(rarest, pa.list_(pa.int64()))],
                names=["class", "ref", "grp", "n", "apart", "rarest"])

    return _with_texts(members, texts, "class", "ref").select("class", "ref", "grp", "x", "y").mapInArrow(
        run, "class bigint, ref bigint, grp bigint, n bigint, apart bigint, rarest array<bigint>")


def _within_references(differences: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of sets with one reference, by their differences to it.

    Alike sets ``a`` and ``b`` differ in at most ``(100 - percent) / (100 + percent)``
    of their summed sizes, so their differences to the reference share at least half
    of what these exceed that by. The first shared one must leave room for the rest in
    both lists; in the shorter list it stands in the first half of those kept.
    """
    listed = differences.select("ref", "class", "grp", "n", "apart", F.posexplode("rarest").alias("at", "shingle"))
    one, two = (listed.select("ref", "shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("class", "grp", "n", "apart", "at")))
                for side in "ab")
    one = one.where(f"2 * at_a * {percent} <= {100 - percent} * n_a")
    ordered = "(apart_a < apart_b or apart_a = apart_b and class_a < class_b) and grp_a != grp_b"
    room = (f"2 * least(apart_a - at_a, apart_b - at_b) * {100 + percent} + {100 - percent} * (n_a + n_b)"
            f" >= (apart_a + apart_b) * {100 + percent}")
    sizes = f"least(n_a, n_b) * 100 >= greatest(n_a, n_b) * {percent}"
    return one.join(two, ["ref", "shingle"]).where(f"{ordered} and {sizes} and {room}").select(
        F.col("class_a").alias("a"), F.col("class_b").alias("b"))


def _grouped_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, row key, ``n_shingles`` and group (``grp``) of every row; ``grp`` means nothing where there are no shingles."""
    with stages_removed(docs.sparkSession) as keep:
        return keep(_grouped(docs, words, percent), "near-duplicate-groups")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    keyed = docs.select("doc_id", "text").withColumn(_ROW, F.xxhash64("doc_id", "text"))
    rows = cut_lineage(_signatures(keyed, words, percent), "part-keys")
    filled = rows.where("n_shingles > 0")
    classes = cut_lineage(filled.groupBy("class").agg(
        F.min(_ROW).alias(_ROW), F.min("n_shingles").alias("n"), F.min("parity").alias("parity")), "shingle-classes")
    entries = filled.select("class", "keys").dropDuplicates(["class"]).select("class", F.explode("keys").alias("key"))
    # A window needs one shuffle of the entries, where counting and joining the counts would need two.
    held = cut_lineage(entries.withColumn("holders", F.count("*").over(Window.partitionBy("key"))).where("holders > 1"), "held-keys")
    # Whole numbers are summed, so that the order of the rows does not change which set is the most typical.
    typical = held.groupBy("class").agg(F.sum(F.floor(100 * F.log2("holders"))).alias("sum"))
    shared = cut_lineage(held.drop("holders").join(
        classes.join(typical, "class").select("class", "n", (F.col("sum") / F.col("n")).alias("typical")), "class"), "shared-keys")

    hubs = shared.groupBy("key").agg(F.max(F.struct("typical", "class", "n")).alias("hub"))
    with_hub = shared.join(hubs, "key").where("class != hub.class").select(
        F.col("hub.class").alias("a"), F.col("class").alias("b"), F.col("hub.n").alias("n_a"), F.col("n").alias("n_b"))
    pairs = cut_lineage(_maybe_alike(_candidates(with_hub, percent), classes, percent), "hub-pairs")
    texts = _texts(keyed, pairs, classes)
    links = cut_lineage(_alike(pairs, texts, words, percent), "hub-links")
    groups = connected_components(links)

    groups = groups.withColumnRenamed("node", "class")
    grouped = shared.join(groups, "class", "left").withColumn("grp", F.coalesce("component", "class")).drop("component")
    mixed = grouped.groupBy("key").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low != high")
    apart = cut_lineage(grouped.join(mixed.select("key"), "key"), "open-keys")
    refs = cut_lineage(_references(apart, classes), "references")
    across = cut_lineage(_maybe_alike(_across_references(apart.join(refs, "class"), percent), classes, percent), "pairs-across-references")

    # A set and its reference were compared above, as a set and the hub of one of its keys.
    members = refs.where("class != ref").join(groups, "class", "left").select(
        "class", "ref", F.coalesce("component", "class").alias("grp"))
    split = members.groupBy("ref").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.count("*").alias("variants"))
    members = cut_lineage(members.join(split.where("low != high").select("ref", "variants"), "ref"), "open-references")
    few, many = (members.where(f"variants {than} {MANY_VARIANTS}").select("class", "ref", "grp") for than in ("<", ">="))
    within = cut_lineage(_maybe_alike(_in_pairs(few, classes, percent), classes, percent), "pairs-of-few-variants")
    direct = across.union(within)
    compared = many.select(F.col("class").alias("a"), F.col("ref").alias("b")).union(direct)
    texts = _texts(keyed, compared, classes, texts)
    common = _share_counts(texts, words)
    within = _within_references(cut_lineage(_differences(many, texts, words, percent, common), "differences"), percent)
    within = _maybe_alike(within.distinct(), classes, percent)
    others = cut_lineage(direct.union(within).distinct(), "other-pairs")
    more = cut_lineage(_alike(others, texts, words, percent), "other-links")
    groups = connected_components(cut_lineage(links.union(more), "links"))

    return rows.select("doc_id", _ROW, "n_shingles", "class").join(
        groups.withColumnRenamed("node", "class"), "class", "left").withColumn("grp", F.coalesce("component", "class"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two texts are linked when the intersection of their shingle sets is at
    least ``percent`` of the union; ``component_id`` is the smallest ``doc_id``
    reachable over links. Null and empty texts, and texts of white space, have
    no shingles and are linked with nothing, so they keep their own id. Rows with
    equal ids are told apart by their texts; a null id never names a component
    unless all its rows have none.
    """
    labelled = _grouped_rows(docs, words, percent)
    names = cut_lineage(labelled.where("n_shingles > 0").groupBy("grp").agg(F.min("doc_id").alias("least")), "group-names")
    return labelled.join(names, "grp", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")), words=3, percent=90)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near duplicates: of each group one row with the smallest id stays.

    Rows are told apart by id and text, so ids may repeat or be missing. Texts without shingles all stay.
    """
    rows = cut_lineage(_grouped_rows(docs, 5, 80).where("n_shingles > 0").select("doc_id", _ROW, "grp"), "grouped-rows")
    kept = rows.groupBy("grp").agg(F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", _ROW)).alias("kept"))
    counts = rows.groupBy("grp", _ROW).agg(F.count("*").alias("n")).join(kept, "grp")
    # Rows to drop, and rows to keep of which there are several copies.
    touched = cut_lineage(counts.withColumn("stays", F.col(_ROW) == F.col(f"kept.{_ROW}")).where("not stays or n > 1")
                          .select(_ROW, "stays"), "near-duplicates")
    keyed = docs.withColumn(_ROW, F.xxhash64("doc_id", "text"))
    copies = keyed.join(touched.where("stays").select(_ROW), _ROW, "left_semi").dropDuplicates([_ROW])
    return keyed.join(touched.select(_ROW), _ROW, "left_anti").unionByName(copies).select(*docs.columns)
