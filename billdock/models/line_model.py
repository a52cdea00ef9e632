"""Predict a bill line's review outcome from features available before review.

Procedure codes and providers have too high a cardinality for one-hot encoding. Each feature is instead
target encoded with the mean label of the training lines that share its value (Micci-Barreca, SIGKDD
Explorations 2001). This takes an aggregation and a join; a small generalized linear model is fit on the result.
"""

from datetime import date
from typing import Literal

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.operators.joins import skew_join
from billdock.sources.scratch import materialize

DEFAULT_CUTOFF = date(2024, 1, 1)
FEATURES = (
    "cpt_code",
    "modifier1",
    "modifier2",
    "provider",
    "reviewed_state",
    "filing_delay",
    "markup",
)

# Training lines are encoded with out-of-fold means to prevent target leakage.
_N_FOLDS = 5
# Weight of the global mean, in lines. Shrinks the means of rare categories toward it.
_SMOOTHING_WEIGHT = 10
# Number of bins per unit of log price.
_BANDS = 4
# Decimal sums are exact, so they do not depend on row order.
_DECIMAL_TYPE = "decimal(8,5)"
_COEFFICIENT_PLACES = 5

Family = Literal["gaussian", "binomial"]


def build_line_features(lines: DataFrame, bills: DataFrame, cutoff: date) -> DataFrame:
    """Return reviewed lines with their `FEATURES` and an `is_training` flag for services before `cutoff`."""
    reviewed = lines.filter(F.col("charges") > 0).dropna(
        subset=["final_allowance", "date_of_service"]
    )
    bill_headers = bills.select(
        F.col("id").alias("claim_bill_id"),
        "provider",
        F.upper("reviewed_state").alias("reviewed_state"),
        F.coalesce("date_inserted", "client_received_date").alias("billed_on"),
    )
    unit_price = F.col("charges").cast("double") / F.when(
        F.col("units") > 0, F.col("units").cast("double")
    )
    enriched = reviewed.withColumns(
        {
            "is_training": F.col("date_of_service") < F.lit(cutoff),
            "log_price": F.log(unit_price).cast(_DECIMAL_TYPE),
        }
    )
    # Take each code's median price from a small histogram. The median is robust to lines with inflated units.
    training_prices = enriched.filter(F.col("is_training")).dropna(subset="log_price")
    histogram = training_prices.groupBy(
        "cpt_code", F.floor(_BANDS * F.col("log_price")).alias("band")
    ).count()
    median_prices = histogram.groupBy("cpt_code").agg(
        (F.percentile("band", 0.5, F.col("count")) / _BANDS).alias("usual")
    )
    features = skew_join(enriched, median_prices, "cpt_code").join(
        bill_headers, "claim_bill_id", "left"
    )
    features = features.withColumns(
        {
            "markup": F.floor(_BANDS * (F.col("log_price") - F.col("usual"))),
            "filing_delay": F.floor(
                2 * F.log2(F.datediff("billed_on", "date_of_service") + 1)
            ),
        }
    )
    return features.select(
        "id",
        "claim_bill_id",
        "charges",
        "final_allowance",
        "is_training",
        *(
            F.coalesce(F.col(feature).cast("string"), F.lit("")).alias(feature)
            for feature in FEATURES
        ),
    )


def predict(
    features: DataFrame, outcome: Column, family: Family, default: float
) -> DataFrame:
    """Fit a model on training lines with a non-null `outcome` and add a `prediction` to every line.

    Unseen categories are encoded with the global mean. If there are no labelled lines, predict `default`.
    """
    label = F.when(F.col("is_training"), outcome.cast(_DECIMAL_TYPE))
    training_fold = F.pmod(
        F.xxhash64(F.coalesce("claim_bill_id", "id")), F.lit(_N_FOLDS)
    ).cast("int")
    fold = F.when(label.isNotNull(), training_fold).otherwise(_N_FOLDS)
    labelled = materialize(features.withColumns({"label": label, "fold": fold}))
    min_label, mean_label, max_label = labelled.agg(
        F.min("label"), F.avg("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return labelled.withColumn(
            "prediction", F.lit(default if mean_label is None else float(mean_label))
        )

    encoded = materialize(_target_encode(labelled, float(mean_label), family))
    score = _fit(encoded.dropna(subset="label"), family)
    return encoded.withColumn(
        "prediction", 1 / (1 + F.exp(-score)) if family == "binomial" else score
    )


def _target_encode(
    labelled: DataFrame, global_mean: float, family: Family
) -> DataFrame:
    """Replace each feature with its smoothed out-of-fold mean label, transformed by the model's link function."""

    def out_of_fold_mean(fold: int) -> Column:
        label = F.when(F.col("fold") != fold, F.col("label"))
        total = F.coalesce(F.sum(label).cast("double"), F.lit(0.0))
        return (total + global_mean * _SMOOTHING_WEIGHT) / (
            F.count(label) + _SMOOTHING_WEIGHT
        )

    unpivoted = labelled.dropna(subset="label").unpivot(
        ["fold", "label"], list(FEATURES), "trait", "level"
    )
    means = F.array(*map(out_of_fold_mean, range(_N_FOLDS + 1))).alias("means")
    encodings = materialize(unpivoted.groupBy("trait", "level").agg(means))

    mean = F.coalesce(F.col("means")[F.col("fold")], F.lit(global_mean))
    encoded_value = F.log(mean / (1 - mean)) if family == "binomial" else mean
    for feature in FEATURES:
        lookup = encodings.filter(F.col("trait") == feature).select(
            F.col("level").alias(feature), "means"
        )
        labelled = (
            labelled.join(lookup, feature, "left")
            .withColumn(feature, encoded_value)
            .drop("means")
        )
    return labelled


def _fit(training: DataFrame, family: Family) -> Column:
    """Fit a GLM and return its linear predictor. Coefficients are rounded to remove summation-order noise."""
    features = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(training)
    model = GeneralizedLinearRegression(family=family, regParam=1e-3).fit(features)
    weights = model.coefficients.toArray().round(_COEFFICIENT_PLACES).tolist()
    terms = (F.col(feature) * weight for feature, weight in zip(FEATURES, weights))
    return sum(terms, F.lit(round(model.intercept, _COEFFICIENT_PLACES)))
