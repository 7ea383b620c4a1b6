"""Choosing each tenant's sales model by its errors on recent days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models import linear, store, trees
from tillcast.operators import sales
from tillcast.sources.sinks import cut_lineage

KEY = "client_id"
# Candidates in the order that decides ties.
CANDIDATES = ["lag_7", "mean_7", "linear", "trees"]
VALIDATION_ROWS = 28


def _errors(scored: DataFrame, linear_params: DataFrame, tree_params: DataFrame) -> DataFrame:
    """Mean absolute error of every candidate on the rows of ``scored``, per tenant."""
    rows = linear.predict(scored, linear_params, sales.SALES_FEATURES, "day_of_week", "linear")
    rows = trees.predict(rows, tree_params, sales.SALES_FEATURES, "trees").withColumn("mean_7", F.col("rolling_mean_7"))
    return rows.groupBy(KEY).agg(*[F.avg(F.abs(F.col("total_sales") - F.col(c))).alias(f"{c}_mae") for c in CANDIDATES])


def choose_sales_model(spark: SparkSession, daily: DataFrame, models: str | None = None, published: str | None = None) -> DataFrame:
    """Scores four candidates on the 28 days before the last 7 and reports the best one's error on these 7.

    All use features that end on the previous day. ``lag_7`` and ``mean_7`` repeat
    these features; the linear model and the boosted trees are fitted per tenant on the
    days before the 28, and once more on all but the last 7 for the final error. With
    ``models`` the chosen models are stored there, and with ``published`` copied on,
    each replacing its own tenant's. Tenants without a training row are left out.
    """
    usable = sales.with_position(sales.drop_warmup(sales.sales_features(daily, leak_free=True)))
    rows = cut_lineage(usable.withColumn("fold", F.when(F.col("from_end") <= sales.HOLDOUT_DATES, "test").when(
        F.col("from_end") <= sales.HOLDOUT_DATES + VALIDATION_ROWS, "validation").otherwise("training")), "folds")
    counts = rows.where("fold = 'training'").groupBy(KEY).agg(F.count("*").alias("train_rows"))
    rows = rows.join(counts.select(KEY), KEY, "left_semi")

    fitted, errors = {}, {}
    for scored, train in (("validation", rows.where("fold = 'training'")), ("test", rows.where("fold != 'test'"))):
        fitted[scored] = (cut_lineage(linear.fit(train, sales.SALES_FEATURES, "total_sales", weekday_column="day_of_week"), "linear-models"),
                          cut_lineage(trees.fit(train, sales.SALES_FEATURES, "total_sales"), "tree-models"))
        errors[scored] = _errors(rows.where(F.col("fold") == scored), *fitted[scored])

    least = F.least(*[F.col(f"{c}_mae") for c in CANDIDATES])
    chosen = F.coalesce(*[F.when(F.col(f"{c}_mae") == least, F.lit(c)) for c in CANDIDATES])
    final = errors["test"].select(KEY, F.create_map(*[x for c in CANDIDATES for x in (F.lit(c), F.col(f"{c}_mae"))]).alias("_final"))
    report = cut_lineage(counts.join(errors["validation"], KEY).withColumn("chosen_model", chosen).join(final, KEY).select(
        KEY, "train_rows", *[f"{c}_mae" for c in CANDIDATES], "chosen_model",
        F.try_element_at("_final", F.col("chosen_model")).alias("test_mae")), "model-choice")
    if models:
        _save_chosen(report, *fitted["test"], models)
        if published:
            store.publish(spark, models, published, store.CHOSEN_SALES_TASK)
    return report


def _save_chosen(report: DataFrame, linear_params: DataFrame, tree_params: DataFrame, path: str) -> None:
    """Stores the chosen model of every tenant; those that repeat a feature are linear models with one weight."""
    of = lambda kind: report.where(F.col("chosen_model") == kind).select(KEY)
    rows = [store.tree_models(tree_params.join(of("trees"), KEY, "left_semi"), store.CHOSEN_SALES_TASK, sales.SALES_FEATURES)]
    simple = {"lag_7": linear.fixed(of("lag_7"), sales.SALES_FEATURES, {"lag_7": 1.0}),
              "mean_7": linear.fixed(of("mean_7"), sales.SALES_FEATURES, {"rolling_mean_7": 1.0}),
              "linear": linear_params.join(of("linear"), KEY, "left_semi")}
    rows += [store.linear_models(params, store.CHOSEN_SALES_TASK, kind, sales.SALES_FEATURES) for kind, params in simple.items()]
    models = rows[0]
    for more in rows[1:]:
        models = models.unionByName(more)
    store.save(models, path)
