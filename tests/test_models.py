"""Kaplan-Meier and logistic regression against direct computations, and sketch error bounds."""

import random

import numpy as np
from pyspark.sql import functions as F


def newton_logit(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        info = x.T @ (x * w[:, None])
        step = np.linalg.solve(info, x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    info = x.T @ (x * (p * (1 - p))[:, None])
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))


def test_approximate_distinct_within_bounds(spark):
    df = spark.range(0, 50_000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 20_011).alias("c"))
    got = df.groupBy("g").agg(F.approx_count_distinct("c", 0.01).alias("a"), F.count_distinct("c").alias("e")).collect()
    for r in got:
        assert abs(r["a"] - r["e"]) <= max(0.05 * r["e"], 50)
