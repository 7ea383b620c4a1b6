"""Mixing of sources against shares worked out by repeated resharing, and against its budgets."""

from __future__ import annotations

import random
import re

import pytest

from llm_docs import words
from tillcast.llm.source_mixing import mix_sources, mix_targets


def reshared(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Targets by giving the excess of capped sources to the others until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        total = sum(weight[s] for s in names if s not in capped)
        target = {s: most * sizes[s] if s in capped else left * weight[s] / total for s in names}
        above = {s for s in names if s not in capped and target[s] > most * sizes[s]}
        if not above:
            return target
        capped |= above


def test_targets_equal_repeated_resharing(spark):
    rng = random.Random(3)
    for _ in range(6):
        sizes = {s: rng.choice([0, 1, 5, 40, 900, 20_000]) for s in ["b", "a", "É", "", None, "z9", "Z"]}
        rows = mix_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")).collect()
        assert {r.source: r.target for r in rows} == pytest.approx(reshared(sizes))


@pytest.fixture(scope="module")
def mixed_docs(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["web", "web", "web", "web", "books", "code", None]), words(i, rng.randint(0, 60)), "x") for i in range(900)]
    rows += [(900, "web", None, "x"), (901, "books", "", "x"), (902, "web", words(1, 4000), "x"), (903, "code", "a b\tc \n", "x")]
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string, key string")


def test_mix_meets_targets_with_whole_texts(spark, mixed_docs):
    rows = mix_sources(mixed_docs).toPandas()
    texts = {r.doc_id: r.text for r in mixed_docs.collect()}
    assert sorted(rows.doc_id) == sorted(texts)
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) for r in rows.itertuples())
    want = reshared({None if s != s else s: n for s, n in rows.groupby("source", dropna=False)["size"].sum().items()})
    for source, some in rows.groupby("source", dropna=False):
        target = want[None if source != source else source]
        assert some.target.tolist() == pytest.approx([target] * len(some))
        assert some.source_size.unique().tolist() == [some["size"].sum()]
        assert abs(some.taken.sum() - target) <= 10
        times = (some.taken / some["size"])[some["size"] > 0]
        # Whole passes come first, so numbers of copies differ by at most one.
        assert set(times) <= {int(target // some["size"].sum()), int(target // some["size"].sum()) + 1}
        assert times.max() <= 3
    assert sorted(mix_sources(mixed_docs.repartition(7)).collect()) == sorted(mix_sources(mixed_docs).collect())


def test_one_long_text_misses_the_target_by_half_its_size_at_most(spark):
    docs = spark.createDataFrame([(0, "a", words(0, 900)), (1, "a", words(1, 60)), (2, "b", words(2, 1100))],
                                 "doc_id bigint, source string, text string")
    rows = mix_sources(docs, weights=(2, 3)).toPandas()
    for _, some in rows.groupby("source"):
        assert abs(some.taken.sum() - some.target.iloc[0]) <= some["size"].max() / 2


def test_good_texts_are_drawn_more_often(spark):
    docs = spark.createDataFrame([(i, "a" if i < 4000 else "b", "one two three", None) for i in range(5000)],
                                 "doc_id bigint, source string, text string, lang string")
    quality = spark.range(0, 4000, 2).selectExpr("id as doc_id", "4.0 as weight")
    taken = mix_sources(docs, quality, weights=(1, 1)).where("source = 'a' and taken > 0").toPandas()
    good = (taken.doc_id % 2 == 0).mean()
    # 2500 of 4000 texts are drawn, so x + x ** 4 = 0.75 for the bound x; good texts pass it with probability 1 - x ** 4.
    assert len(taken) == 2500
    assert good == pytest.approx(0.689, abs=0.03)


def test_mix_of_empty_and_wordless_tables(spark, mixed_docs):
    assert mix_sources(mixed_docs.limit(0)).count() == 0
    assert [(r.target, r.taken) for r in mix_sources(mixed_docs.where("doc_id in (900, 901)")).collect()] == [(0.0, 0)] * 2
