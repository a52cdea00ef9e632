"""Model training and scoring jobs that run against a directory of Parquet tables."""

import sys

from pyspark.sql import DataFrame, SparkSession

from billdock.models import review, segments
from billdock.sources.tables import read_tables


def allowance_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each recent line's allowance for setting reserves, and print the model's error."""
    result = review.estimate_allowances(
        *read_tables(spark, data_dir, "bill_lines", "bills")
    )
    print(
        "Allowance model on the later lines:",
        result.quality.first().asDict(),
        file=sys.stderr,
    )
    return result.lines


def line_denial_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each recent line's denial probability for prioritizing review, and print the AUC."""
    result = review.estimate_denial_risks(
        *read_tables(spark, data_dir, "bill_lines", "bills")
    )
    print(
        "Denial model on the later lines:",
        result.quality.first().asDict(),
        file=sys.stderr,
    )
    return result.lines


def provider_billing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers into six segments by billing profile for peer comparison."""
    return segments.with_segments(
        segments.billing_profiles(*read_tables(spark, data_dir, "bills", "bill_lines"))
    )
