"""Main text of web pages.

Markup tells which blocks of a page may belong to its text: those of its
article and main elements or, where it has none, all that no menu, form,
advert or comment holds. The words of these blocks are joined into one stream
for the pages of a host, and a suffix array over it finds the word runs that
stand on many of the pages: notices and other boilerplate. Blocks that such
runs cover go. Unique ones stay, and so do articles that pages copy from each
other.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.sinks import cut_lineage
from tillcast.sources.tables import table_path

# Elements that never hold article text, and whole class names, ids and roles that say the same of any element.
SKIPPED = set("nav aside script style noscript template iframe button select textarea svg head title footer".split())
SKIPPED_NAMES = set("""
    ad ads advert adverts advertisement advertising ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper adsbygoogle sponsored promo
    banner cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice cookie-popup consent notice popup modal
    newsletter newsletter-form newsletter-signup subscribe share share-bar share-buttons share-links sharing social social-icons
    social-links social-media social-share sidebar left-sidebar right-sidebar sidebar-left sidebar-right widget-area
    menu main-menu nav-menu nav navbar main-nav site-nav navigation main-navigation site-navigation post-navigation
    breadcrumb breadcrumbs footer page-footer site-footer contentinfo pagination""".split())
# The same for lists whose entries are often article elements themselves.
LIST_NAMES = set("""
    comment comments comment-list comment-section comments-area comments-section post-comments disqus disqus_thread
    related related-articles related-content related-links related-posts related-stories""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
MAIN = {"article", "main"}
INLINE = set("a abbr b bdi bdo cite code data dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# What may stand in a head; anything else starts the body, also where </head> is left out.
HEAD_CONTENT = set("base link meta noscript script style template title".split())
# Start tags that end an open p.
ENDS_P = set("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
             "h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
P_LIMITS = set("button caption object table td template th".split())
# Start tag: the open elements that it ends, and those beyond which it ends none.
_ITEM_LIMITS = set("article aside blockquote dl details fieldset figure footer form header main menu nav ol section table td template th ul".split())
_TABLE_LIMITS = {"table", "template"}
ENDS = {
    "li": ({"li"}, _ITEM_LIMITS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _ITEM_LIMITS)),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, _TABLE_LIMITS)),
    "tr": ({"tr", "caption", "colgroup"}, _TABLE_LIMITS),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "caption", "colgroup"}, _TABLE_LIMITS)),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
}

SLICE_PAGES = 100
BUNDLE_PAGES = 400
BUNDLE_WORDS = 700_000
RUN_WORDS = 6
# A run is boilerplate on half of a host's pages, but at least FEW_PAGES. Outside article and main elements MANY_PAGES
# are enough on any host of up to MANY_PAGES * RARE pages; beyond, one page in RARE.
FEW_PAGES, MANY_PAGES, RARE = 3, 10, 1000
# Pages are dealt to the bundles of a host by hash, so a run on half of all pages is on far more than this share of each large bundle.
BUNDLE_SHARE = 8


class _Open(NamedTuple):
    """An open element: whether it is skipped for good, is in a main or article element, is in an article, and what around it may be skipped."""

    tag: str
    skipped: bool = False
    main: bool = False
    article: bool = False
    doubtful: tuple[int, ...] = ()


class _Blocks(HTMLParser):
    """Collects (text, in main element) of each block that no skipped element holds.

    Names and forms outside an article are doubtful: an element around a main
    element is never skipped, nor is one around an article if the page has no
    other article and no main element elsewhere.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._found: list[tuple[str, bool, tuple[int, ...]]] = []
        self._open: list[_Open] = [_Open("")]
        self._text: list[str] = []
        self._elements = 0
        self._lists: set[int] = set()
        self._around_main: set[int] = set()
        self._has_main = False
        self._articles: list[tuple[bool, tuple[int, ...]]] = []

    def blocks(self) -> list[tuple[str, bool]]:
        self._end_block()
        kept = self._around_main
        articles = [(inside, set(around) - kept) for inside, around in self._articles]
        if all(around for _, around in articles):
            kept = kept.union(*(around for inside, around in articles
                                if inside >= self._has_main and self._lists.isdisjoint(around)))
        return [(text, main) for text, main, doubtful in self._found if kept.issuperset(doubtful)]

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self._found.append((text, self._open[-1].main, self._open[-1].doubtful))
        self._text = []

    def _end_open(self, ended: set[str], limits: set[str]) -> None:
        """Closes the innermost open element of ``ended`` with all it holds, unless one of ``limits`` lies between."""
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in ended:
                del self._open[i:]
                return
            if self._open[i][0] in limits:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self._end_block()
        if self._open[-1][0] == "head" and tag not in HEAD_CONTENT:
            self._open.pop()
        if tag in ENDS:
            self._end_open(*ENDS[tag])
        if tag in ENDS_P:
            self._end_open({"p"}, P_LIMITS)
        if tag in VOID:
            return
        _, skipped, main, article, doubtful = self._open[-1]
        names = {name for k, v in attrs if v and (k in ("class", "role") or k == "id" and tag not in HEADINGS) for name in v.lower().split()}
        listed = not LIST_NAMES.isdisjoint(names)
        if tag in MAIN:
            if tag == "main" and not skipped:
                self._around_main.update(doubtful)
                self._has_main = True
            elif not (skipped or article):
                self._articles.append((main, doubtful))
            main, article = True, article or tag == "article"
        elif tag in SKIPPED:
            skipped = True
        elif tag == "form" or tag == "header" and not main or tag != "body" and (listed or not SKIPPED_NAMES.isdisjoint(names)):
            if article:
                skipped = True
            else:
                self._elements += 1
                doubtful = (*doubtful, self._elements)
                if listed:
                    self._lists.add(self._elements)
        self._open.append(_Open(tag, skipped, main, article, doubtful))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                break
            if self._open[i][0] in MAIN or self._open[i][0] in SKIPPED and tag in INLINE | {"p", "li"}:
                break  # a stray end tag does not close the element around it

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if self._open[-1][0] == "head" and not data.isspace():
            self._open.pop()
        if not self._open[-1].skipped:
            self._text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, bool]]:
    """(text, in an article or main element) of the blocks of a page that markup does not rule out."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.blocks()


def suffix_array(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes in order, and the length that each shares with the one before it.

    Prefix doubling: a rank is the place of the first suffix with the same
    start, so only suffixes that still share theirs are sorted again.
    """
    n = len(stream)
    order, rank, width, ranks = np.arange(n), np.zeros(n, np.int64), 0, []
    tied, key = np.arange(n), np.asarray(stream)
    while len(tied):
        by = np.argsort(key)
        key, order[tied] = key[by], order[tied][by]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank = rank.copy()
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        ranks.append(rank)
        width = 2 * width or 1
        tied = tied[~(new & np.append(new[1:], True))]
        ahead = order[tied] + width
        key = rank[order[tied]] * (n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
    shared = np.zeros(n, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        left, right = order[:-1] + shared[1:], order[1:] + shared[1:]
        inside = np.maximum(left, right) + (1 << level) <= n
        same = np.zeros(n - 1, bool)
        same[inside] = ranks[level][left[inside]] == ranks[level][right[inside]]
        shared[1:] += same * (1 << level)
    return order, shared


def word_codes(words: list[str]) -> np.ndarray:
    """16 bits of each word's hash, as :func:`text_codes` has them; a run of words has enough of them to tell it from others."""
    return np.array([(xxhash.xxh64_intdigest(w, 42) & 0xFFFF) - 0x8000 for w in words], np.int16)


def text_codes(blocks: str) -> Column:
    """The :func:`word_codes` of a column of blocks, computed by Spark."""
    return F.transform(F.split(F.array_join(blocks, " "), " "), lambda w: (F.xxhash64(w).bitwiseAND(F.lit(0xFFFF)) - 0x8000).cast("smallint"))


def run_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the ``RUN_WORDS`` words from each word on, as far as there are so many."""
    runs = np.zeros(max(len(codes) - RUN_WORDS + 1, 0), np.uint64)
    for i in range(RUN_WORDS if len(runs) else 0):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(runs)].astype(np.uint64)
    return runs.view(np.int64)


def run_counts(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``RUN_WORDS`` words in ``pages``, given as word codes, and on how many pages each stands."""
    if not pages:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lengths = np.array([len(codes) + 1 for codes in pages])
    ends = np.cumsum(lengths)
    stream = np.concatenate([part for codes in pages for part in (codes, [0])]).astype(np.int64)
    hashes = np.append(run_hashes(stream), np.zeros(min(RUN_WORDS - 1, len(stream)), np.int64))
    stream[ends - 1] = 0x10000 + np.arange(len(pages))  # a separator of its own: no run crosses pages
    page_of = np.repeat(np.arange(len(pages)), lengths)
    order, shared = suffix_array(stream)
    group = np.cumsum(shared < RUN_WORDS)  # suffixes that start with the same run
    inside = (np.arange(len(stream)) + RUN_WORDS < ends[page_of])[order]
    order, group = order[inside], group[inside]
    _, first = np.unique(group, return_index=True)
    pairs = np.unique(group * len(pages) + page_of[order])
    return hashes[order[first]], np.unique(pairs // len(pages), return_counts=True)[1]


def boilerplate_pages(pages: int, marked: bool) -> int:
    """On how many of a host's ``pages`` a run has to stand to be boilerplate, where markup shows the article or not."""
    half = max(FEW_PAGES, -(-pages // 2))
    return half if marked else max(min(MANY_PAGES, half), -(-pages // RARE))


def main_blocks(blocks: list[tuple[str, bool]]) -> tuple[list[str], bool]:
    """The blocks of the article and main elements and True, or all blocks and False if the page has no such element."""
    marked = [text for text, main in blocks if main]
    return marked or [text for text, _ in blocks], bool(marked)


def without_boilerplate(blocks: list[str], marked: bool, boilerplate: np.ndarray) -> str:
    """The blocks of which runs with hashes in ``boilerplate`` cover no more than half of the words.

    An article that would lose half of its words or more is one that other pages copy, and stays whole.
    """
    if not len(boilerplate):
        return " ".join(blocks)
    split = [text.split() for text in blocks]
    codes = word_codes([w for block in split for w in block])
    covered = np.zeros(len(codes) + 1, np.int64)
    hit = np.flatnonzero(np.isin(run_hashes(codes), boilerplate))
    covered[hit] += 1
    covered[hit + RUN_WORDS] -= 1
    covered = np.cumsum(covered) > 0
    starts = np.cumsum([0, *map(len, split)])
    kept = [2 * np.count_nonzero(covered[a:b]) <= b - a for a, b in zip(starts, starts[1:])]
    if marked and 2 * sum(len(words) for words, keep in zip(split, kept) if keep) <= len(codes):
        return " ".join(blocks)
    return " ".join(text for text, keep in zip(blocks, kept) if keep)


def bundle_texts(pages: list[str | None]) -> list[str]:
    """Main text of each page of one host. Pages with the same words throughout count as one page."""
    found = [main_blocks(page_blocks(html)) for html in pages]
    boilerplate = {}
    for marked in (False, True):
        different = {tuple(" ".join(blocks).split()) for blocks, inside in found if blocks and inside == marked}
        hashes, counts = run_counts([word_codes(words) for words in different])
        boilerplate[marked] = hashes[counts >= boilerplate_pages(len(different), marked)]
    return [without_boilerplate(blocks, marked, boilerplate[marked]) for blocks, marked in found]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks that may belong to the text of each page, and whether an article or main element holds them."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_PAGES):
            part = batch.slice(at, SLICE_PAGES)
            found = [main_blocks(page_blocks(html)) for html in part.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array([marked for _, marked in found], pa.bool_()),
                                              pa.array([blocks for blocks, _ in found], pa.list_(pa.string()))],
                                             names=["page_id", "url", "_host", "_marked", "_blocks"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per bundle of pages of one host: on how many each run stands, and with a null run how many they are.

    Runs that cannot be boilerplate are left out: in a bundle that is all of its host by their
    number there, in the articles of a larger host where few pages of the bundle have them.
    """
    host, last, bundle, size = None, None, [], 0
    begun = False  # whether an earlier host or bundle ended in this partition, and the bundle is the first of its host

    def flush(ended: bool) -> pa.RecordBatch:
        hashes, counts = run_counts(bundle)
        least = boilerplate_pages(len(bundle), host[1]) if begun and ended else len(bundle) // BUNDLE_SHARE if host[1] else 1
        hashes, counts = hashes[counts >= least], counts[counts >= least]
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(hashes) + 1, host[0])), pa.array(np.full(len(hashes) + 1, host[1])),
            pa.concat_arrays([pa.array([None], pa.int64()), pa.array(hashes, pa.int64())]),
            pa.array(np.append(len(bundle), counts), pa.int64())], names=["_host", "_marked", "run", "pages"])

    for batch in batches:
        hosts, marks, words = (batch.column(i).to_pylist() for i in range(3))
        for i, codes in enumerate(batch.column(3)):
            here = (hosts[i], marks[i])
            if (here, words[i]) == last:
                continue  # pages with the same words count as one
            if bundle and (here != host or len(bundle) >= BUNDLE_PAGES or size >= BUNDLE_WORDS):
                yield flush(here != host)
                begun, bundle, size = here != host, [], 0
            host, last = here, (here, words[i])
            bundle.append(codes.values.to_numpy())
            size += len(bundle[-1])
    if bundle:
        yield flush(False)


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for marked, blocks, runs in zip(*batch.columns[2:]):
            boilerplate = runs.values.to_numpy(zero_copy_only=False) if runs.is_valid else np.zeros(0, np.int64)
            texts.append(without_boilerplate(blocks.as_py(), marked.as_py(), boilerplate))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (empty if there is none) of every row of ``pages``.

    Runs of words are counted in bundles of bounded size and summed over each
    host, so a host of any number of pages spreads over tasks and its
    boilerplate is found wherever it stands. Null html counts as empty, a null
    url as a host of its own; repeated rows are extracted each.
    """
    host = F.xxhash64(F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")))
    parsed = cut_lineage(pages.select(F.col("page_id").cast("bigint"), "url", host.alias("_host"), "html").mapInArrow(
        _parsed, "page_id bigint, url string, _host bigint, _marked boolean, _blocks array<string>"), "page-blocks")
    group = ["_host", "_marked"]
    counts = cut_lineage(
        parsed.where(F.size("_blocks") > 0)
        .select(*group, F.xxhash64(F.array_join("_blocks", " ")).alias("_words"), text_codes("_blocks").alias("_codes"))
        .repartitionByRange(*group, "_words").sortWithinPartitions(*group, "_words")
        .mapInArrow(_counted, "_host bigint, _marked boolean, run bigint, pages bigint"), "page-runs")
    half = F.greatest(F.lit(FEW_PAGES), F.ceil(F.sum("pages") / 2))
    least = F.when(F.col("_marked"), half).otherwise(F.greatest(F.least(F.lit(MANY_PAGES), half), F.ceil(F.sum("pages") / RARE)))
    hosts = counts.where("run is null").groupBy(*group).agg(least.alias("least"))
    # Stored, so that Spark knows its size: if it is small, the pages need not be shuffled to meet it.
    boilerplate = cut_lineage(
        counts.where("run is not null").groupBy(*group, "run").agg(F.sum("pages").alias("pages"))
        .where(F.col("pages") >= FEW_PAGES).join(hosts, group).where("pages >= least")
        .groupBy(*group).agg(F.collect_list("run").alias("_runs")), "page-boilerplate")
    return parsed.join(boilerplate, group, "left").select("page_id", "url", "_marked", "_blocks", "_runs").mapInArrow(
        _cleaned, "page_id bigint, url string, text string")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract_main_text(spark.read.parquet(table_path(folder, "pages")))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
