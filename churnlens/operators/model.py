"""Weighted, L2-regularised logistic regression of churn, its scores, ROC
AUC, coefficients and adjusted odds ratios.

The model minimises ``0.5*|beta|^2 + C * sum_i w_i * logloss_i`` with an
unpenalised intercept, on z-scored adoption flags and tenure plus a one-hot
channel (no category dropped), with balanced class weights.

Spark's own ``LogisticRegression`` fits it. That class minimises the weighted
mean loss plus ``regParam/2 * |beta|^2``, so ``regParam`` is 1 over ``C`` times
the sum of the weights.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnlens.functions.ordered import running_totals
from churnlens.operators.drivers import (action_usage_pivot, adoption_flags, channel_numbers, numbered_channels,
                                         numeric_features, scaler_stats, tenure_days, training_rows, zscore)

log = logging.getLogger(__name__)


@dataclass
class ChurnModel:
    """A fitted churn model with everything scoring needs: coefficients,
    intercept, the training means and deviations, and the channel categories."""

    actions: list[int]
    stats: dict[str, tuple[float, float]]
    categories: list[str]
    coefficients: list[float]
    intercept: float
    training_rows: int
    dropped_rows: int
    c: float = 1.0
    iterations: int = 0

    def feature_names(self) -> list[str]:
        return ([f"numeric__{c}" for c in self.stats]
                + [f"channel_ohe__channel_{cat}" for cat in self.categories])

    def with_probability(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``churn_probability``, by the training scaling. A channel
        that the model has not met adds nothing."""
        scaled = len(self.stats)
        z = F.lit(float(self.intercept)) + F.coalesce("_of_channel", F.lit(0.0))
        for (c, (mean, std)), beta in zip(self.stats.items(), self.coefficients[:scaled]):
            z = z + F.lit(float(beta)) * zscore(c, mean, std)
        channels = rows.sparkSession.createDataFrame(
            list(zip(self.categories, self.coefficients[scaled:])), "channel string, _of_channel double")
        return rows.join(F.broadcast(channels), "channel", "left").select(
            *rows.columns, (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("churn_probability"))

    def to_json(self) -> str:
        return json.dumps({"actions": self.actions, "stats": self.stats, "categories": self.categories,
                           "coefficients": self.coefficients, "intercept": self.intercept,
                           "training_rows": self.training_rows, "dropped_rows": self.dropped_rows,
                           "c": self.c, "iterations": self.iterations})

    def parameters(self, spark: SparkSession) -> DataFrame:
        """One row per feature with its coefficient and, for scaled features,
        the training mean and deviation."""
        scales = [*self.stats.values(), *[(None, None)] * len(self.categories), (None, None)]
        rows = [(name, float(beta), *scale) for name, beta, scale in zip(
            [*self.feature_names(), "intercept"], [*self.coefficients, self.intercept], scales)]
        return spark.createDataFrame(
            rows, "feature string, coefficient double, feature_mean double, feature_deviation double")

    def save(self, spark: SparkSession, folder: str) -> str:
        """Write the model (one JSON document) to a new folder under ``folder``
        and return its path. A save that was cut short harms neither this nor
        later ones: nothing is replaced, and :func:`newest_saved` passes it over."""
        path = f"{folder}/{uuid.uuid4().hex}"
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.text(path)
        return path

    @classmethod
    def from_json(cls, text: str) -> "ChurnModel":
        m = json.loads(text)
        return cls(m["actions"], {k: tuple(v) for k, v in m["stats"].items()}, m["categories"],
                   m["coefficients"], m["intercept"], m["training_rows"], m["dropped_rows"], m["c"],
                   m["iterations"])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        return cls.from_json(spark.read.text(path).first()[0])


def newest_saved(spark: SparkSession, folder: str) -> str | None:
    """Path of the model under ``folder`` whose save was completed last, if any."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    newest = max(found, key=lambda f: f.getModificationTime(), default=None)
    return newest and newest.getPath().getParent().toString()


def fit_churn_model(features: DataFrame, actions: list[int], c: float = 1.0,
                    max_iter: int = 1000, tol: float = 1e-12) -> ChurnModel:
    """Fit on rows with a known tenure; rows without one are dropped, counted
    and logged. Fails when either class has no training row, or when the fit
    has not converged after ``max_iter`` iterations.
    """
    numeric = numeric_features(actions)
    # One narrow, persisted copy of what the fit reads: the feature pipeline
    # (joins and aggregations) runs once, not once per statistic or pass.
    base = features.select("channel", "churn_proxy", *numeric).persist(StorageLevel.MEMORY_AND_DISK)
    counts = base.agg(
        F.count_if(F.col("tenure_days_since_signup").isNotNull() & (F.col("churn_proxy") == 1)).alias("pos"),
        F.count_if(F.col("tenure_days_since_signup").isNotNull() & (F.col("churn_proxy") == 0)).alias("neg"),
        F.count_if(F.col("tenure_days_since_signup").isNull()).alias("dropped")).first()
    pos, neg, dropped = counts["pos"], counts["neg"], counts["dropped"]
    log.warning("churn model: %d training rows, %d dropped for a missing tenure", pos + neg, dropped)
    if pos == 0 or neg == 0:
        base.unpersist()
        raise ValueError("both churned and not churned training rows are needed to fit the model")
    n = pos + neg
    training = training_rows(base)
    stats = scaler_stats(training, numeric)
    numbers = channel_numbers(training)
    # The model holds a coefficient for each channel, so its size is that of this list.
    cats = [r[0] for r in numbers.orderBy("channel_number").select("channel").collect()]
    model = ChurnModel(actions, stats, cats, [], 0.0, n, dropped, c)
    weight = F.when(F.col("churn_proxy") == 1, F.lit(n / (2.0 * pos))).otherwise(F.lit(n / (2.0 * neg)))
    rows = numbered_channels(training, numbers).select(
        array_to_vector(F.array(*[zscore(x, mean, std) for x, (mean, std) in stats.items()])).alias("scaled"),
        "channel_number", F.col("churn_proxy").cast("double").alias("label"), weight.alias("weight"))
    try:
        encoder = OneHotEncoder(inputCol="channel_number", outputCol="channel_onehot", dropLast=False)
        rows = VectorAssembler(inputCols=["scaled", "channel_onehot"], outputCol="features").transform(
            encoder.fit(rows).transform(rows))
        # The balanced weights add up to the number of rows.
        fitted = LogisticRegression(weightCol="weight", regParam=1.0 / (c * n), standardization=False,
                                    maxIter=max_iter, tol=tol).fit(rows)
    finally:
        base.unpersist()
    model.iterations = fitted.summary.totalIterations
    if model.iterations >= max_iter:
        raise RuntimeError(f"the churn model has not converged after {max_iter} iterations")
    model.coefficients = [float(v) for v in fitted.coefficients]
    model.intercept = float(fitted.intercept)
    return model


def score_churn(model: ChurnModel, features: DataFrame) -> DataFrame:
    """Churn probability per training row, with the training scaling."""
    return model.with_probability(training_rows(features)).select("customerid", "churn_proxy", "churn_probability")


def score_new_customers(model: ChurnModel, customers: DataFrame, usage: DataFrame) -> DataFrame:
    """Churn probability of each new subscriber row with a signup date, by a model fitted earlier.

    ``usage`` holds the same customers' usage totals.
    """
    new = customers.where(F.col("first_subscription_date").isNotNull() & F.col("signup_date").isNotNull())
    wide = tenure_days(adoption_flags(action_usage_pivot(new, usage, model.actions), model.actions))
    return model.with_probability(wide).select(*customers.columns, "churn_probability")


def roc_auc(scored: DataFrame, label: str = "churn_proxy", score: str = "churn_probability") -> DataFrame:
    """Unweighted ROC AUC: the share of (positive, negative) pairs where the
    positive scores higher, ties counting one half.

    Rows are grouped by score, then each score adds its positives times the
    negatives ranked below it (a running total computed range by range), so
    no pairs are formed and no task sees more than one score range.
    """
    by_score = scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    ranked = running_totals(by_score, score, ["neg", "pos"])
    below = F.col("cum_neg") - F.col("neg")
    return ranked.agg(
        F.try_divide(F.sum(F.col("pos") * (below + F.col("neg") / F.lit(2.0))),
                     F.first("total_pos") * F.first("total_neg")).alias("train_auc"))


def model_coefficients(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Feature name and coefficient, numeric features first, then the intercept."""
    rows = list(zip(model.feature_names(), model.coefficients)) + [("intercept", model.intercept)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def adjusted_odds_ratios(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """exp(coefficient) of each action's adoption flag, by action id.

    Flags are standardised, so a ratio is per standard deviation of the flag.
    """
    coefs = dict(zip(model.feature_names(), model.coefficients))
    rows = [(int(a), math.exp(coefs[f"numeric__action_adopt_{a}"])) for a in model.actions]
    return spark.createDataFrame(rows, "action_type_id bigint, adjusted_or_churn_proxy double") \
        .orderBy("action_type_id")
