"""Pre-load record counts and balance checks for an extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.extract import records
from billdock.extract.fields import HEADER_COLUMNS, RECORD_LENGTH, TARGET_WIDTHS
from billdock.extract.records import ACCEPTED, BLANK, REJECTED, has_status
from billdock.functions.numbers import is_amount, money_or_zero, parse_money, sum_money
from billdock.plans.bills import provider_address
from billdock.schemas import MONEY


def file_control_totals(raw: DataFrame) -> DataFrame:
    """Return counts and totals per delivered file, for reconciliation with the sender's control totals."""
    is_non_blank = ~has_status(BLANK)
    is_accepted = has_status(ACCEPTED)
    projected = records.check_records(raw).select(
        "file_name",
        "arrived_at",
        "status",
        F.when(is_non_blank, F.length("record_text")).alias("length"),
        # Detect duplicates by hash to avoid shuffling the full record text.
        F.when(is_non_blank, F.unhex(F.sha2("record_text", 256))).alias("digest"),
        F.when(is_accepted, F.col("bill_number")).alias("bill_number"),
        F.when(is_accepted, parse_money("charges")).alias("charges"),
        F.when(is_accepted, parse_money("allowed")).alias("allowed"),
    )
    return projected.groupBy("file_name").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.count("*").alias("n_rows"),
        *(
            F.count_if(has_status(status)).alias(f"n_{status}")
            for status in (BLANK, REJECTED, ACCEPTED)
        ),
        F.count_if(F.col("length") < RECORD_LENGTH).alias("n_short"),
        F.count_if(F.col("length") > RECORD_LENGTH).alias("n_long"),
        (F.count("length") - F.count_distinct("digest")).alias("n_repeats"),
        F.count_distinct("bill_number").alias("n_bills"),
        money_or_zero(sum_money("charges")).alias("total_charges"),
        money_or_zero(sum_money("allowed")).alias("total_allowed"),
    )


def records_per_bill(raw: DataFrame) -> DataFrame:
    """Count records and distinct sequence ids per bill number, including invalid records."""
    by_bill = records.with_fields(records.drop_blank_records(raw)).groupBy(
        "bill_number"
    )
    return by_bill.agg(
        F.count("*").alias("n_records"),
        F.count_distinct("bill_sequence_id").alias("n_sequences"),
    )


def unbalanced_lines(details: DataFrame) -> DataFrame:
    """Return lines where the charge minus both reductions differs from the allowed amount or cannot be checked."""
    amounts = details.select(
        "record_id",
        "bill_number",
        parse_money("charges").alias("charges"),
        # This is the only amount not validated upstream, because it is not loaded.
        F.when(
            is_amount(F.col("review_reductions")), parse_money("review_reductions")
        ).alias("review_reductions"),
        parse_money("ppo_discount").alias("ppo_discount"),
        parse_money("allowed").alias("allowed"),
    )
    difference = (
        F.col("charges")
        - F.col("review_reductions")
        - F.col("ppo_discount")
        - F.col("allowed")
    )
    return amounts.withColumn("difference", difference.cast(MONEY)).filter(
        ~F.col("difference").eqNullSafe(0)
    )


def truncation_losses(accepted: DataFrame) -> DataFrame:
    """Count truncated values and the resulting collisions for each width-limited target column.

    Provider values count once per distinct header, and billed codes once per line.
    """
    # Grouping sets produce a row per header and a row per billed code with its line count in a single pass.
    grouped = accepted.groupingSets(
        [list(HEADER_COLUMNS), ["billed_code"]], *HEADER_COLUMNS, "billed_code"
    )
    weighted = grouped.agg(F.count("*").alias("n_lines")).withColumns(
        {
            "weight": F.when(
                F.col("billed_code").isNotNull(), F.col("n_lines")
            ).otherwise(1),
            "provider_address": provider_address(),
        }
    )
    values = weighted.unpivot("weight", list(TARGET_WIDTHS), "field", "value").filter(
        F.col("value") != ""
    )
    widths = F.map_from_arrays(
        F.lit(list(TARGET_WIDTHS)), F.lit(list(TARGET_WIDTHS.values()))
    )
    width = widths[F.col("field")]
    length = F.length("value")

    by_truncated_value = values.groupBy("field", F.left("value", width)).agg(
        F.sum("weight").alias("n_values"),
        F.sum(F.when(length > width, F.col("weight"))).alias("n_cut"),
        F.max(length).alias("max_length"),
        F.count_distinct("value").alias("n_originals"),
    )
    truncation_stats = by_truncated_value.groupBy("field").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_cut").alias("n_cut"),
        F.max("max_length").alias("max_length"),
        F.count_if(F.col("n_originals") > 1).alias("n_ambiguous"),
    )
    target_fields = accepted.sparkSession.range(1).select(
        F.explode(widths).alias("field", "width")
    )
    return target_fields.join(truncation_stats, "field", "left").fillna(0)
