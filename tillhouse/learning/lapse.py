"""Predict customer lapse (churn): the probability of no purchase in the coming months."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    log2,
    when,
)

from tillhouse.functions.money import ratio_or_null
from tillhouse.learning.buying import BetaGeoModel
from tillhouse.sources.scratch import materialize

HORIZON_MONTHS = 6

# For fitting, histories are binned on a log scale with this many bins per doubling of purchases
# and of days. Even a century of orders produces fewer than 100,000 bins.
STEPS_PER_DOUBLING = 3


def score_lapse_risk(sales: DataFrame, cut_off: date) -> DataFrame:
    """Score each existing customer's probability of no purchase in the six months from `cut_off`.

    A single `BetaGeoModel` is fitted to all customers who bought before the cut-off, regardless of
    their number or the history's length. `lapsed` is the observed label, for evaluation only. No
    data on or after the cut-off leaks into `lapse_probability`.
    """
    horizon = datediff(add_months(lit(cut_off), HORIZON_MONTHS), lit(cut_off))
    days_before = datediff(lit(cut_off), "order_date")
    purchase_age = when(days_before > 0, days_before)
    purchase_dates = sales.select("cust_key", "order_date").dropna().distinct()
    histories = purchase_dates.groupBy("cust_key").agg(
        (count(purchase_age) - 1).alias("repeats"),
        F.min(purchase_age).alias("recency_days"),
        F.max(purchase_age).alias("known_days"),
        (count_if((days_before <= 0) & (-days_before < horizon)) == 0).alias("lapsed"),
    )
    customers = materialize(histories.filter("repeats >= 0"))

    frequency, recency, tenure = map(col, ("repeats", "recency_days", "known_days"))
    active_days = tenure - recency
    bin_keys = [
        floor(log2(1 + n) * STEPS_PER_DOUBLING)
        for n in (frequency, active_days, recency)
    ]
    binned = customers.groupBy(*bin_keys).agg(
        *map(avg, (frequency, active_days, tenure)), count("*")
    )
    bin_stats = np.array([row[-4:] for row in sorted(binned.collect())], float).reshape(
        -1, 4
    )
    history_days = float(bin_stats[:, 2].max(initial=1))
    probability = BetaGeoModel.fit(bin_stats).no_visit(
        frequency, active_days, tenure, horizon, history_days
    )
    return customers.select(
        "cust_key", recency, "lapsed", probability.alias("lapse_probability")
    )


def evaluate_lapse_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the model's MSE, the best constant predictor's MSE, and the ROC AUC.

    Probabilities are binned to 0.0001 for the AUC, so the single-task sort has at most 10,001 rows.
    """
    lapsed = col("lapsed")
    probability = col("lapse_probability")
    bins = scores.groupBy(F.round(probability, 4).alias("step")).agg(
        count_if(lapsed).alias("gone"),
        count_if(~lapsed).alias("stayed"),
        F.sum((probability - lapsed.cast("int")) ** 2).alias("squared_error"),
    )
    negatives_below = F.sum("stayed").over(Window.orderBy("step")) - col("stayed") / 2
    n_pos = F.sum("gone").cast("double")
    n_neg = F.sum("stayed").cast("double")
    return bins.withColumn("right_pairs", col("gone") * negatives_below).agg(
        ratio_or_null(F.sum("squared_error"), n_pos + n_neg).alias(
            "mean_squared_error"
        ),
        ratio_or_null(n_pos * n_neg, (n_pos + n_neg) ** 2).alias(
            "constant_mean_squared_error"
        ),
        ratio_or_null(F.sum("right_pairs"), n_pos * n_neg).alias("area_under_roc"),
    )
