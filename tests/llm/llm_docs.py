"""Small document tables for the tests of the corpus operators; all texts are made up."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id bigint, text string, lang string, hash string, n_tokens string"


def doc_frame(spark, texts, ids=None):
    """Documents with ``texts``; the extra columns carry names that operators use themselves."""
    ids = list(ids if ids is not None else range(len(texts)))
    return spark.createDataFrame([(i, t, "en", f"h{i}", "kept") for i, t in zip(ids, texts)], DOC_SCHEMA)


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(count))
