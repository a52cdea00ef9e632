"""Reports on an extract's charges, savings and payment turnaround."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billdock.extract.fields import STATE_CODE_SLOTS
from billdock.functions.numbers import parse_money, parse_number, ratio, sum_money
from billdock.functions.text import is_unused_slot
from billdock.operators.joins import skew_join
from billdock.operators.quantiles import quantile_position
from billdock.plans.claims import with_claim_id
from billdock.settings import ClaimScope
from billdock.sources.scratch import materialize

# Sequence numbers have six characters, so a bill has at most 1,100 chunks.
_LINES_PER_CHUNK = 1000


def matched_totals(
    details: DataFrame, claims: DataFrame, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """Return one row per bill number and claim matched by any of its records, with totals for the whole bill."""
    subtotals = materialize(
        details.groupBy("bill_number", "claim_number").agg(
            F.count("*").alias("n_lines"),
            F.sum(parse_money("charges")).alias("charges"),
            F.sum(parse_money("allowed")).alias("allowed"),
        )
    )
    totals = subtotals.groupBy("bill_number").agg(
        F.sum("n_lines").alias("n_lines"),
        sum_money("charges").alias("total_charges"),
        sum_money("allowed").alias("total_allowed"),
    )
    matches = (
        with_claim_id(subtotals, claims, scope)
        .select("bill_number", "claim_id")
        .dropna()
        .distinct()
    )
    return skew_join(matches, totals, "bill_number", "inner")


def code_lists(details: DataFrame) -> DataFrame:
    """Return each bill's billed codes in line order as a comma-separated string, without truncation.

    Duplicate lines are counted before the shuffle, and large bills are sorted and concatenated in chunks across
    multiple tasks. Only the concatenated chunks are merged in a single task.
    """
    code = F.col("billed_code")
    code_counts = details.groupBy(
        "bill_number", parse_number("bill_sequence_id").alias("sequence_no"), code
    )
    code_counts = code_counts.agg(F.count_if(code != "").alias("n"))

    chunks = code_counts.groupBy(
        "bill_number", F.floor(F.col("sequence_no") / _LINES_PER_CHUNK).alias("stretch")
    ).agg(
        F.sort_array(
            F.collect_list(F.when(code != "", F.struct("sequence_no", code, "n")))
        ).alias("runs"),
        F.sum("n").alias("n"),
    )
    codes = F.flatten(
        F.transform(
            "runs", lambda run: F.array_repeat(run.billed_code, run.n.cast("int"))
        )
    )
    chunk_struct = F.struct(
        "stretch",
        F.array_join(codes, ",").alias("text"),
        F.array_distinct("runs.billed_code").alias("codes"),
    )
    bills = chunks.groupBy("bill_number").agg(
        F.sort_array(F.collect_list(F.when(F.col("n") > 0, chunk_struct))).alias(
            "pieces"
        ),
        F.sum("n").alias("n_codes"),
    )
    return bills.select(
        "bill_number",
        F.array_join("pieces.text", ",").alias("codes"),
        "n_codes",
        F.size(F.array_distinct(F.flatten("pieces.codes")))
        .cast("bigint")
        .alias("n_distinct_codes"),
    )


def network_savings(accepted: DataFrame) -> DataFrame:
    """Roll up charges, discounts and savings by network, form type and month. Level 0 is the grand total."""
    dimensions = ["ppo_network", "form_type", "month"]
    measures = ["charges", "ppo_discount", "allowed"]
    # Pre-aggregate per bill so the rollup replicates bills rather than lines for each level.
    per_bill = accepted.withColumn(
        "month", F.trunc("bill_date_inserted", "month")
    ).groupBy(*dimensions, "bill_number")
    per_bill = per_bill.agg(
        F.count("*").alias("n"),
        *(F.sum(parse_money(name)).alias(name) for name in measures),
    )
    totals = per_bill.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("n").alias("n_lines"),
        F.count_distinct("bill_number").alias("n_bills"),
        *(sum_money(name).alias(f"total_{name}") for name in measures),
    )
    total_charges = F.col("total_charges")
    return totals.select(
        "level",
        *dimensions,
        "n_lines",
        "n_bills",
        *(f"total_{name}" for name in measures),
        ratio(total_charges - F.col("total_allowed"), total_charges).alias(
            "savings_rate"
        ),
    )


def reason_code_usage(accepted: DataFrame) -> DataFrame:
    """Return the line count, bill count and total reduction per state and reduction reason code."""
    exploded = accepted.select(
        F.upper("reviewed_state").alias("reviewed_state"),
        F.explode(F.array_distinct(F.array(*STATE_CODE_SLOTS))).alias("reason_code"),
        "bill_number",
        (parse_money("charges") - parse_money("allowed")).alias("reduction"),
    )
    code = F.col("reason_code")
    grouped = exploded.filter((code != "") & ~is_unused_slot(code)).groupBy(
        "reviewed_state", code
    )
    return grouped.agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("bill_number").alias("n_bills"),
        sum_money("reduction").alias("total_reduction"),
    )


def turnaround(headers: DataFrame) -> DataFrame:
    """Compute exact percentiles of the days from bill receipt to payment, by state and month of receipt."""
    bills = headers.groupBy("bill_number").agg(
        F.min("received_date").alias("received"),
        F.min("provider_check_date").alias("paid"),
        F.min(F.upper("reviewed_state")).alias("reviewed_state"),
    )
    histogram = bills.filter(F.col("received").isNotNull()).groupBy(
        "reviewed_state",
        F.trunc("received", "month").alias("month"),
        F.datediff("paid", "received").alias("days"),
    )
    days, n_bills = F.col("days"), F.col("count")
    # Each window partition has one row per distinct `days` value, regardless of the bill count.
    window = Window.partitionBy("reviewed_state", "month")
    n_valid = F.sum(F.when(days >= 0, n_bills))
    cumulative_counts = histogram.count().withColumns(
        {
            "n_timed": n_valid.over(window),
            "reached": n_valid.over(window.orderBy("days")),
        }
    )
    percentiles = {
        "median_days": Fraction(1, 2),
        "p90_days": Fraction(9, 10),
        "max_days": Fraction(1),
    }
    return cumulative_counts.groupBy("reviewed_state", "month").agg(
        F.sum(n_bills).alias("n_bills"),
        F.sum(F.when(days.isNull(), n_bills).otherwise(0)).alias("n_unpaid"),
        F.sum(F.when(days < 0, n_bills).otherwise(0)).alias("n_paid_early"),
        *(
            F.min(
                F.when(F.col("reached") >= quantile_position("n_timed", q), days)
            ).alias(name)
            for name, q in percentiles.items()
        ),
    )
