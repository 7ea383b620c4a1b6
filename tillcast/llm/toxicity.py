"""Severity of toxic language by cumulative-link ordinal regression.

A text is described by which words and word beginnings it contains. One weight
per feature is shared by all grades; ordered thresholds on the weighted sum
give the probability of reaching each grade, and their sum is the expected
severity. The features are those whose presence moves the mean grade most.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.units import held_for_run, let_go, strings, text_slices
from tillcast.sources.tables import table_path

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = range(4, 9)
# Labelled rows used to fit the model; the fit is a fixed amount of work whatever the size of the corpus.
SAMPLE = 12_000
FEATURES = 200
MIN_TEXTS = 8


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings of 4 to 8 letters, marked by a trailing dash."""
    return [word, *(word[:n] + "-" for n in _BEGINNINGS if n < len(word))]


def text_features(text: str) -> set[str]:
    return {f for w in set(_WORD.findall(text.lower())) for f in word_features(w)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class SeverityModel:
    """Shared feature weights and one threshold for each grade above the lowest."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each score."""
        return _sigmoid(scores[:, None] - np.array(self.thresholds)[None, :])

    def scorer(self):
        """A function from a text to its weighted sum of features, for many texts in one worker."""
        # Few words begin like a feature; the others need no closer look, and none has to be remembered.
        letters = min(_BEGINNINGS)
        beginnings = {f[:letters] for f in self.weights}

        def score(text: str) -> float:
            found: set[str] = set()
            for word in set(_WORD.findall(text.lower())):
                if word[:letters] in beginnings:
                    found.update(f for f in word_features(word) if f in self.weights)
            return sum(self.weights[f] for f in sorted(found))

        return score


def fit_ordinal(present: np.ndarray, grades: np.ndarray, levels: int, penalty: float = 0.5,
                steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the penalised likelihood of ``grades`` (0 to ``levels`` - 1).

    ``present`` is the 0/1 matrix of texts and features. Thresholds are kept in
    order by fitting the logarithms of their distances.
    """
    n, m = present.shape
    share = np.array([np.mean(grades >= k) for k in range(1, levels)]).clip(1 / (n + 1), 1 - 1 / (n + 1))
    start = np.log((1 - share) / share)
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    params = np.concatenate([np.zeros(m), start[:1], gaps])
    first, second = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        thresholds = params[m] + np.concatenate([[0], np.cumsum(np.exp(params[m + 1:]))])
        # reach[:, k]: probability of at least grade k; a grade's probability is the difference of neighbours.
        reach = np.hstack([np.ones((n, 1)), _sigmoid(present @ params[:m, None] - thresholds[None, :]), np.zeros((n, 1))])
        chance = np.maximum(reach[rows, grades] - reach[rows, grades + 1], 1e-12)
        slope = reach * (1 - reach)
        by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / chance
        by_threshold = np.zeros((n, levels + 1))
        by_threshold[rows, grades] += slope[rows, grades] / chance
        by_threshold[rows, grades + 1] -= slope[rows, grades + 1] / chance
        by_threshold = by_threshold[:, 1:levels].sum(axis=0)
        tail = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([present.T @ by_score + penalty * params[:m], tail[:1],
                                   tail[1:] * np.exp(params[m + 1:])]) / n
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        params = params - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return params[:m], params[m] + np.concatenate([[0], np.cumsum(np.exp(params[m + 1:]))])


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature the number of texts that hold it, by grade, in slices of the texts."""
    let_go()
    for batch in batches:
        grades = batch.column(1).to_pylist()
        for start, some in text_slices(strings(batch.column(0))):
            counts: Counter = Counter()
            for i, text in enumerate(some, start):
                counts.update((f, grades[i]) for f in text_features(text))
            keys = list(counts)
            yield pa.RecordBatch.from_arrays([
                pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                pa.array([counts[k] for k in keys], pa.int64())], names=["feature", "grade", "texts"])


def fit_severity(docs: DataFrame, grades: DataFrame, sample: int = SAMPLE, features: int = FEATURES) -> SeverityModel:
    """Fits the model on up to ``sample`` graded texts, chosen by a hash of their id.

    ``grades`` holds ``doc_id`` and ``grade`` (0 is harmless); rows with a null
    in either are left out, and equal texts count once. Without texts of at
    least two grades the model has no features and gives every text the lowest grade.
    """
    chosen = (grades.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int"))
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("text", "grade").dropDuplicates(["text"]))
    levels = {r[0]: r[1] for r in texts.groupBy("grade").count().collect()}
    total, top = sum(levels.values()), max(levels, default=0)
    if len(levels) < 2:
        return SeverityModel({}, (30.0,))
    mean = sum(g * n for g, n in levels.items()) / total
    spread = (sum(g * g * n for g, n in levels.items()) / total - mean**2) ** 0.5
    counted = texts.select("text", "grade").mapInArrow(_feature_counts, "feature string, grade int, texts bigint")
    held = counted.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum(F.col("texts") * F.col("grade")).alias("grades"))
    weight = F.abs(F.col("grades") / F.col("texts") - mean) * F.sqrt("texts") / spread
    # Beginnings of one word that stand in the same texts say the same: the shortest speaks for all.
    held = (held.where(F.col("texts") >= MIN_TEXTS)
            .groupBy(F.substring("feature", 1, min(_BEGINNINGS)), "texts", "grades").agg(F.min("feature").alias("feature")))
    names = [r[0] for r in held.orderBy(weight.desc(), "feature").limit(features).select("feature").collect()]
    place = {f: i for i, f in enumerate(names)}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(place[f] for f in text_features(t) if f in place) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)],
                                             names=["found", "grade"])

    fitted = texts.mapInArrow(rows, "found array<int>, grade int").orderBy("found", "grade").collect()
    present = np.zeros((len(fitted), len(names)))
    for i, row in enumerate(fitted):
        present[i, row.found] = 1
    weights, thresholds = fit_ordinal(present, np.array([r.grade for r in fitted]), top + 1)
    return SeverityModel(dict(zip(names, weights.tolist())), tuple(thresholds.tolist()))


def _reach(model: SeverityModel):
    """Column function from a text to (severity, toxicity)."""
    this_run = uuid.uuid4().hex

    @F.pandas_udf("severity double, toxicity double")
    def reach(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = held_for_run(this_run, model.scorer)
        for texts in batches:
            reached = model.reach(np.array([score(t or "") for t in texts], float))
            yield pd.DataFrame({"severity": reached.sum(axis=1), "toxicity": reached[:, 0]})

    return reach


def add_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Adds ``severity`` (expected grade) and ``toxicity`` (probability of any grade above 0) to every row.

    A null text counts as empty. Columns of these names are replaced; all others stay as they are.
    """
    scored = docs.drop("severity", "toxicity").withColumn("_reach", _reach(model)("text"))
    return scored.withColumns({"severity": F.col("_reach.severity"), "toxicity": F.col("_reach.toxicity")}).drop("_reach")


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from the toxic label: 0 harmless, 1 toxic. Tables with finer grades can be passed to the fit as they are."""
    return labels.select("doc_id", F.col("toxic").alias("grade"))


def model_of_folder(spark: SparkSession, folder: str, docs: DataFrame) -> SeverityModel:
    """The model fitted on ``docs`` with the labels table of ``folder``."""
    return fit_severity(docs, label_grades(spark.read.parquet(table_path(folder, "labels"))))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is more likely toxic than not."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    scored = add_severity(docs.select("doc_id", "text"), model_of_folder(spark, folder, docs))
    return scored.select("doc_id", "severity", "toxicity", (F.col("toxicity") > 0.5).alias("toxic"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are more likely harmless than toxic, with their columns."""
    reached = _reach(model_of_folder(spark, folder, docs))("text")
    return docs.where(reached["toxicity"] <= 0.5)
