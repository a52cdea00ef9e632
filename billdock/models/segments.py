"""Provider segmentation by billing profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.functions.numbers import money_or_zero, ratio
from billdock.plans.bills import line_totals
from billdock.sources.scratch import materialize

FEATURES = ("log_lines_per_bill", "log_mean_charge", "allowed_share")

_SEED = 7
_PROVIDERS_PER_TASK = 500_000
# Means and centroids are rounded to this many significant digits to remove summation-order noise.
_SIGNIFICANT_DIGITS = 9


def billing_profiles(bills: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute `n_lines` and the `FEATURES` for each provider from its lines with positive charges."""
    bill_totals = bills.filter(F.col("provider") != "").join(
        line_totals(lines.filter(F.col("charges") > 0)), "id"
    )
    n_lines = F.sum("n_lines")
    charges = F.sum("line_charges")
    return bill_totals.groupBy("provider").agg(
        n_lines.alias("n_lines"),
        F.log(ratio(n_lines, F.count("*"))).alias("log_lines_per_bill"),
        F.log(ratio(charges, n_lines)).alias("log_mean_charge"),
        ratio(F.sum(money_or_zero("line_allowed")), charges).alias("allowed_share"),
    )


def with_segments(profiles: DataFrame, n_segments: int = 6) -> DataFrame:
    """Add a zero-based `segment` column by running k-means on the standardized features."""
    profiles = materialize(profiles)
    n_providers, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    scaled_cols = {
        f"scaled_{name}": (F.col(name) - _round_significant(mean))
        / _round_significant(stddev)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
        if stddev and stddev > 10**-_SIGNIFICANT_DIGITS
    }
    if not scaled_cols:
        return profiles.withColumn("segment", F.lit(0))
    points = profiles.withColumns(scaled_cols)

    # Initial centroids are sampled per partition, so partitioning must depend only on the data.
    partitioned = points.repartition(
        n_providers // _PROVIDERS_PER_TASK + 2, "provider"
    ).sortWithinPartitions("provider")
    vectors = (
        VectorAssembler(inputCols=list(scaled_cols), outputCol="features")
        .transform(partitioned)
        .select("features")
    )
    model = KMeans(k=n_segments, seed=_SEED, maxIter=50, tol=0.01).fit(vectors)

    centroids = sorted(
        [_round_significant(value) for value in centroid]
        for centroid in model.clusterCenters()
    )
    distances = F.array(
        *(
            sum(
                (F.col(name) - coord) ** 2 for name, coord in zip(scaled_cols, centroid)
            )
            for centroid in centroids
        )
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return points.select(
        *profiles.columns, nearest_cluster.cast("int").alias("segment")
    )


def _round_significant(value: float) -> float:
    return float(f"{value:.{_SIGNIFICANT_DIGITS}g}")
