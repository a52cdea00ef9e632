"""Exact quantiles per group, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billdock.sources.scratch import materialize

# Each log-scale bin has a relative width of about 0.1%, so the full decimal(19,4) range fits in 70,000 bins.
_BANDS_PER_LOG_UNIT = 1000


def quantile_position(count_col: str, q: Fraction) -> Column:
    """Return the rank max(ceil(q * count), 1), using integer arithmetic to avoid floating-point error."""
    return F.expr(
        f"greatest(({count_col} * {q.numerator} + {q.denominator - 1}) div {q.denominator}, 1)"
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's `n_values` and, for each named quantile q, the value at rank ceil(q * n).

    Rows with a null in `value_col` or `group_cols` are skipped. Values are first aggregated into counts. A
    fine-grained histogram then locates the bin containing each rank, and only those bins are sorted.
    """
    numeric_value = F.col(value_col).cast("double")
    bin_id = F.floor(
        F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * _BANDS_PER_LOG_UNIT
    )
    counts = (
        df.select(*group_cols, value_col)
        .dropna()
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_n"))
    )
    counts = materialize(counts.withColumn("_band", bin_id))

    group_window = Window.partitionBy(*group_cols)
    histogram = counts.groupBy(*group_cols, "_band").agg(F.sum("_n").alias("_in_band"))
    histogram = histogram.withColumns(
        {
            "n_values": F.sum("_in_band").over(group_window),
            "_before": F.sum("_in_band").over(group_window.orderBy("_band"))
            - F.col("_in_band"),
        }
    )
    ranks = {name: quantile_position("n_values", q) for name, q in quantiles.items()}
    quantile_bins = histogram.filter(
        F.exists(
            F.array(*ranks.values()),
            lambda rank: (rank - F.col("_before")).between(1, F.col("_in_band")),
        )
    )

    cumulative_count = F.col("_before") + F.sum("_n").over(
        Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    )
    ranked = counts.join(quantile_bins, [*group_cols, "_band"]).withColumn(
        "_reached", cumulative_count
    )
    return ranked.groupBy(*group_cols, "n_values").agg(
        *(
            F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
            for name, rank in ranks.items()
        )
    )
