"""Logistic regression on a company's own history to predict whether it reports a loss next year."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    lit,
    try_divide,
)

from panelsmith.functions.ratios import as_fraction
from panelsmith.operators.cells import pivot_annual_ratios
from panelsmith.vocabulary import COMPANY_YEAR_KEY

FIRST_HELD_OUT_YEAR = 2023
FEATURES = ["roe_level", "past_roe_level", "roa_level", "is_losing", "past_loss_share"]

# Fallback when the training data lacks either class: a lower ROE simply means a higher risk.
_DEFAULT_COEFFICIENTS = {
    "intercept": -1.0,
    **dict.fromkeys(FEATURES, 0.0),
    "roe_level": -3.0,
}

_SCORE_BINS = 10_000


def build_loss_examples(company_cells: DataFrame) -> DataFrame:
    """Build features and the ``next_loss`` label, if known, for each company and year with an ROE.

    Features use only the company's own values up to that year. Ratios are scaled into (-1, 1)
    with softsign to limit the influence of outliers.
    """
    ratios = pivot_annual_ratios(company_cells, COMPANY_YEAR_KEY, ["roe", "roa", "eps"])
    roe_level = _softsign(as_fraction("roe"), 0.1)
    roa_level = _softsign(as_fraction("roa"), 0.04)
    annual_features = ratios.withColumns(
        {
            "year": col("period_label").cast("int"),
            "roe_level": roe_level,
            "roa_level": coalesce(roa_level, roe_level),
            "is_losing": (coalesce("eps", "roa", "roe") < 0).cast("double"),
        }
    )
    history_window = Window.partitionBy("market", "ticker").orderBy("year")
    examples = annual_features.withColumns(
        {
            "past_roe_level": avg("roe_level").over(history_window),
            "past_loss_share": avg("is_losing").over(history_window),
            "next_loss": F.max("eps").over(history_window.rangeBetween(1, 1)) < 0,
            "is_held_out": col("year") >= FIRST_HELD_OUT_YEAR,
        }
    )
    with_roe = examples.where(col("roe").isNotNull())
    return with_roe.select(*COMPANY_YEAR_KEY, "is_held_out", "next_loss", *FEATURES)


def train(examples: DataFrame) -> DataFrame:
    """Fit the model and return it as one row: ``intercept``, coefficients and ``is_trained``."""
    labelled = examples.where(~col("is_held_out") & col("next_loss").isNotNull())
    class_counts = labelled.agg(
        count_if("next_loss"), count_if(~col("next_loss"))
    ).collect()[0]
    coefficients = _DEFAULT_COEFFICIENTS
    is_trained = all(class_counts)
    if is_trained:
        training = labelled.select(
            array_to_vector(array(*FEATURES)).alias("features"),
            col("next_loss").cast("double").alias("label"),
        )
        reg_param = 2.0 / sum(class_counts)
        model = LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-4).fit(
            training
        )
        coefficients = dict(
            zip(
                _DEFAULT_COEFFICIENTS,
                np.r_[model.intercept, model.coefficients.toArray()].tolist(),
            )
        )
    fields = coefficients | {"is_trained": is_trained, "n_examples": sum(class_counts)}
    columns = [lit(value).alias(name) for name, value in fields.items()]
    return examples.sparkSession.range(1, numPartitions=1).select(*columns)


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the loss probability ``p_loss`` for the held-out examples."""
    (coefficients,) = model.collect()
    log_odds = coefficients["intercept"] + sum(
        coefficients[name] * col(name) for name in FEATURES
    )
    p_loss = (1 / (1 + exp(-log_odds))).alias("p_loss")
    held_out = examples.where("is_held_out")
    return held_out.select("market", "ticker", "period_label", "next_loss", p_loss)


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Compute accuracy at a 0.5 threshold, Brier score and ROC AUC for each year with labels.

    The AUC is computed over a fixed number of score bins to avoid sorting a whole year's rows.
    """
    is_loss = col("next_loss")
    p_loss = col("p_loss")
    labelled = scores.where(is_loss.isNotNull())
    bins = labelled.groupBy(
        "period_label", floor(p_loss * _SCORE_BINS).alias("bin")
    ).agg(
        count_if(is_loss).alias("losses"),
        count_if(~is_loss).alias("others"),
        count_if((p_loss >= 0.5) == is_loss).alias("right"),
        F.sum(F.pow(p_loss - is_loss.cast("int"), 2)).alias("squared_error"),
    )
    cumulative_negatives = F.sum("others").over(
        Window.partitionBy("period_label").orderBy("bin")
    )
    bins = bins.withColumn(
        "outranked", col("losses") * (cumulative_negatives - col("others") / 2)
    )
    n_positives = F.sum("losses")
    n_negatives = F.sum("others")
    n_examples = n_positives + n_negatives
    return bins.groupBy("period_label").agg(
        n_examples.alias("n_examples"),
        n_positives.alias("n_losses"),
        (F.sum("right") / n_examples).alias("accuracy"),
        (F.sum("squared_error") / n_examples).alias("brier_score"),
        try_divide(F.sum("outranked"), n_positives.cast("double") * n_negatives).alias(
            "roc_area"
        ),
    )


def _softsign(ratio: Column, scale: float) -> Column:
    return ratio / (F.abs(ratio) + scale)
