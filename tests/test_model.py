"""The churn model against an exact NumPy Newton solve, AUC against a
brute-force pair count, and the model's edge cases. All data is seeded
synthetic input made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import drivers, model

ACTIONS = [1, 2, 3]


def synthetic_features(spark, n=600, seed=7, constant_flag=False):
    rng = np.random.default_rng(seed)
    flags = rng.integers(0, 2, size=(n, 3))
    if constant_flag:
        flags[:, 2] = 1
    tenure = rng.integers(10, 2000, size=n)
    channels = rng.choice(["Direct", " ppc ", "SEO", "Unknown"], size=n)
    z = -0.8 * flags[:, 0] + 0.5 * flags[:, 1] + 0.0004 * tenure - 0.6 + (channels == "SEO") * 0.7
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(int)
    rows = [(i, str(channels[i]), int(y[i]), *[int(f) for f in flags[i]], int(tenure[i])) for i in range(n)]
    rows.append((n, "Direct", 0, 1, 0, 1, None))  # missing tenure: dropped from training
    schema = ("customerid long, channel string, churn_proxy int, action_adopt_1 int, action_adopt_2 int, "
              "action_adopt_3 int, tenure_days_since_signup long")
    return spark.createDataFrame(rows, schema)


def newton_solution(x, y, c=1.0):
    n = len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    xi = np.hstack([x, np.ones((n, 1))])
    b = np.zeros(xi.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xi @ b))
        g = c * xi.T @ (w * (p - y))
        g[:-1] += b[:-1]
        h = c * (xi * (w * p * (1 - p))[:, None]).T @ xi
        h[np.arange(len(b) - 1), np.arange(len(b) - 1)] += 1
        step = np.linalg.solve(h, g)
        b -= step
        if np.abs(step).max() < 1e-14:
            break
    return b


def design(features):
    """Scaled flags and tenure, then one column for each channel."""
    rows = drivers.training_rows(features).toPandas().sort_values("customerid")
    numeric = rows[drivers.numeric_features(ACTIONS)].to_numpy(float)
    spread = numeric.std(0)
    scaled = (numeric - numeric.mean(0)) / np.where(spread == 0, 1, spread)
    channels = np.array(sorted(set(rows.channel)))
    return np.hstack([scaled, rows.channel.to_numpy()[:, None] == channels]), rows.churn_proxy.to_numpy(float)


def test_fit_matches_newton_solve(spark):
    features = synthetic_features(spark)
    fitted = model.fit_churn_model(features, ACTIONS)
    assert fitted.dropped_rows == 1 and fitted.training_rows == 600
    x, y = design(features)
    ref = newton_solution(x, y)
    got = np.append(fitted.coefficients, fitted.intercept)
    assert np.all((np.abs(got - ref) <= 1e-6) | (np.abs(got - ref) <= 1e-4 * np.abs(ref)))
    names = fitted.feature_names()
    assert names[:4] == ["numeric__action_adopt_1", "numeric__action_adopt_2", "numeric__action_adopt_3",
                         "numeric__tenure_days_since_signup"]
    assert names[4:] == ["channel_ohe__channel_ ppc ", "channel_ohe__channel_Direct", "channel_ohe__channel_SEO",
                         "channel_ohe__channel_Unknown"]


def test_scores_and_auc(spark):
    features = synthetic_features(spark)
    fitted = model.fit_churn_model(features, ACTIONS)
    scored = model.score_churn(fitted, features).orderBy("customerid").collect()
    x, y = design(features)
    b = newton_solution(x, y)
    p_ref = 1 / (1 + np.exp(-(np.hstack([x, np.ones((len(y), 1))]) @ b)))
    p = np.array([r.churn_probability for r in scored])
    assert np.max(np.abs(p - p_ref)) < 1e-6
    pos, neg = p[y == 1], p[y == 0]
    brute = sum((a > b_) + 0.5 * (a == b_) for a in pos for b_ in neg) / (len(pos) * len(neg))
    auc = model.roc_auc(model.score_churn(fitted, features)).first().train_auc
    assert auc == pytest.approx(brute, abs=1e-12)


def test_auc_counts_ties_as_half(spark):
    scored = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1), (0, 0.9)],
                                   "churn_proxy int, churn_probability double")
    # pairs (pos, neg): (0.5,0.5)=.5 (0.5,0.1)=1 (0.5,0.9)=0 (0.9,0.5)=1 (0.9,0.1)=1 (0.9,0.9)=.5
    assert model.roc_auc(scored).first().train_auc == pytest.approx(4 / 6)


def test_constant_flag_gets_zero_coefficient(spark):
    fitted = model.fit_churn_model(synthetic_features(spark, constant_flag=True), ACTIONS)
    assert fitted.coefficients[2] == 0.0
    ratios = {r.action_type_id: r.adjusted_or_churn_proxy
              for r in model.adjusted_odds_ratios(spark, fitted).collect()}
    assert ratios[3] == 1.0


def test_single_class_fails(spark):
    features = synthetic_features(spark).where("churn_proxy = 0")
    with pytest.raises(ValueError):
        model.fit_churn_model(features, ACTIONS)


def test_unseen_channel_adds_nothing(spark):
    features = synthetic_features(spark)
    fitted = model.fit_churn_model(features, ACTIONS)
    row = drivers.training_rows(features).orderBy("customerid").first()
    z = fitted.intercept + sum(beta * (row[name] - mean) / spread for beta, (name, (mean, spread))
                               in zip(fitted.coefficients, fitted.stats.items()))
    other = features.where(F.col("customerid") == row.customerid).withColumn("channel", F.lit("New"))
    assert model.score_churn(fitted, other).first().churn_probability == pytest.approx(1 / (1 + np.exp(-z)))


def test_one_hot_numbers_channels_in_order(spark):
    rows = drivers.channel_one_hot(synthetic_features(spark)).collect()
    order = [" ppc ", "Direct", "SEO", "Unknown"]
    assert len(rows) == 600
    assert all(r.channel_onehot == [float(c == r.channel) for c in order] for r in rows)


def test_model_round_trip(spark, scratch):
    fitted = model.fit_churn_model(synthetic_features(spark), ACTIONS)
    assert model.newest_saved(spark, scratch) is None
    # A save that was killed leaves a folder without the mark of success.
    os.makedirs(f"{scratch}/killed")
    first = fitted.save(spark, scratch)
    os.remove(f"{first}/_SUCCESS")
    assert model.newest_saved(spark, scratch) is None
    second = fitted.save(spark, scratch)
    assert model.newest_saved(spark, scratch).endswith(second)
    assert model.ChurnModel.load(spark, second) == fitted


def test_standardized_columns_have_unit_deviation(spark):
    features = synthetic_features(spark)
    z = drivers.feature_standardize(features, ACTIONS).toPandas()
    for c in [c for c in z.columns if c.startswith("z_")]:
        assert abs(z[c].mean()) < 1e-9
        assert z[c].std(ddof=0) == pytest.approx(1.0, abs=1e-9)


def test_balanced_weights_sum_to_n(spark):
    w = drivers.balanced_weights(synthetic_features(spark)).toPandas()
    assert w.class_weight.sum() == pytest.approx(600)
    assert w.groupby("churn_proxy").class_weight.sum().tolist() == pytest.approx([300, 300])


def test_rows_of_a_large_channel_stay_in_their_tasks(spark):
    features = synthetic_features(spark)
    fitted = model.ChurnModel(ACTIONS, {}, ["Direct"], [0.5], 0.0, 1, 0)
    for rows in (drivers.channel_one_hot(features), fitted.with_probability(features)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [channel" in plan and "SortMergeJoin" not in plan
