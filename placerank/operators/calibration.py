"""Score weights learnt from hand-set ranks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placerank.operators.scoring import SCORE_NAMES, WEIGHT_COLUMNS
from placerank.operators.util import large

FITTED = "category string, places long, weights array<double>, intercept double, rmse double"


def fit_weights(places: int, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Non-negative weights, free intercept and error of the least-squares fit of the last value to the others.

    ``sums`` and ``products`` are totals over the places of all values and of their
    pairwise products.  Each step sets one weight to its best value given the others,
    until no step changes the error.
    """
    mean = sums / places
    spread = products / places - np.outer(mean, mean)
    inner, target = spread[:-1, :-1], spread[:-1, -1]
    weights = np.zeros(len(target))
    free = [i for i in range(len(target)) if inner[i, i] > 1e-9 * max(1.0, mean[i] ** 2)]
    while True:
        gained = 0.0
        for i in free:
            best = max(0.0, weights[i] + (target[i] - inner[i] @ weights) / inner[i, i])
            gained += inner[i, i] * (best - weights[i]) ** 2
            weights[i] = best
        if gained <= 1e-12:
            break
    error = spread[-1, -1] - 2 * target @ weights + weights @ inner @ weights
    return weights, float(mean[-1] - mean[:-1] @ weights), float(np.sqrt(max(0.0, error)))


def calibrate_weights(scores: DataFrame, hand_ranks: DataFrame) -> DataFrame:
    """(category, places, weights, intercept, rmse): how each category's scores explain its hand-set ranks.

    ``hand_ranks`` holds (poi_id, override_rank), each place once; ranks other than 1 to 5
    are left out.  Spark adds up the products of scores and ranks, so that each category
    is one row of fixed size by the time its weights are fitted.
    """
    values = F.concat(F.transform("scores", lambda s: F.coalesce(s.cast("double"), F.lit(0.0))), F.array(F.col("override_rank").cast("double")))
    rows = scores.join(large(hand_ranks.where("override_rank BETWEEN 1 AND 5")), "poi_id").where("category IS NOT NULL").select(
        "category", values.alias("v"))
    n = len(SCORE_NAMES) + 1
    v = F.col("v")
    totals = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("places"), F.array(*(F.sum(v[i]) for i in range(n))).alias("sums"),
        F.array(*(F.sum(v[i] * v[j]) for i in range(n) for j in range(i, n))).alias("products"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        upper = np.triu_indices(n)
        for batch in batches:
            fitted = []
            for row in batch.itertuples():
                products = np.zeros((n, n))
                products[upper] = row.products
                products.T[upper] = row.products
                fitted.append((row.category, row.places, *fit_weights(row.places, np.array(row.sums), products)))
            yield pd.DataFrame(fitted, columns=["category", "places", "weights", "intercept", "rmse"])

    return totals.mapInPandas(fit, FITTED)


def weight_table(fitted: DataFrame) -> DataFrame:
    """Fitted weights in the columns of the category_weights table."""
    note = F.format_string("fitted to %d hand-set ranks", "places")
    return fitted.select("category", note.alias("note"), *(F.col("weights")[i].alias(c) for i, c in enumerate(WEIGHT_COLUMNS)))
