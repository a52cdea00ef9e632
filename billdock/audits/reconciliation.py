"""Reconciliation of an extract against the stored tables."""

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.functions.numbers import (
    count_or_zero,
    parse_money,
    parse_number,
    sum_money,
)
from billdock.operators.joins import skew_join, anti_join, semi_join
from billdock.operators.pruning import filter_by_key_range
from billdock.plans.batches import get_batch_bill_ids
from billdock.plans.bills import line_totals, staged_totals
from billdock.sources.scratch import materialize


def staged_allowances(details: DataFrame) -> DataFrame:
    """Return `staged_allowed` per bill number, rounding each line to the cent before summing."""
    rounded_allowed = parse_number("allowed", "decimal(18,2)")
    return details.groupBy("bill_number").agg(
        sum_money(rounded_allowed).alias("staged_allowed")
    )


def loaded_allowances(bills: DataFrame, lines: DataFrame, batch_id: int) -> DataFrame:
    """Return `line_allowed` per account number and control number for a batch's bills that have lines."""
    pruned_lines = filter_by_key_range(lines, get_batch_bill_ids(bills, batch_id))
    with_lines = bills.filter(F.col("batch_id") == batch_id).join(
        line_totals(pruned_lines), "id"
    )
    return with_lines.groupBy("account_number", "control_number").agg(
        sum_money("line_allowed").alias("line_allowed")
    )


def total_mismatches(
    details: DataFrame,
    bills: DataFrame,
    lines: DataFrame,
    batch_id: int,
    *,
    null_differs: bool = False
) -> DataFrame:
    """Return a batch's bills whose staged, bill-level and line-level allowed amounts differ, sorted by account number.

    A null amount counts as a mismatch only with `null_differs`, which also includes bills that were never loaded.
    """
    batch = bills.filter(F.col("batch_id") == batch_id).select(
        F.col("control_number").alias("bill_number"),
        "account_number",
        F.col("total_allowed").alias("bill_allowed"),
    )
    # Compare accounts with equal sums once, and explode them back to one row each only in the result.
    line_sums = loaded_allowances(bills, lines, batch_id).groupBy(
        F.col("control_number").alias("bill_number"), "line_allowed"
    )
    staged = (
        materialize(staged_allowances(details))
        if null_differs
        else staged_allowances(details)
    )
    joined = skew_join(batch, staged, "bill_number", "inner")
    if null_differs:
        # An outer join would prevent Spark from splitting the partition of a skewed bill number.
        joined = joined.unionByName(
            anti_join(staged, batch.select("bill_number")), allowMissingColumns=True
        )
    joined = joined.join(
        line_sums.agg(F.count("*").alias("n_accounts")), "bill_number", "left"
    )

    amount_cols = ("staged_allowed", "bill_allowed", "line_allowed")
    pairs = combinations(map(F.col, amount_cols), 2)
    is_mismatch = reduce(
        or_, (~a.eqNullSafe(b) if null_differs else a != b for a, b in pairs)
    )
    account_index = F.explode_outer(F.sequence(F.lit(1), "n_accounts"))
    mismatches = joined.filter(is_mismatch).withColumn("account", account_index)
    return mismatches.select("bill_number", "account_number", *amount_cols).orderBy(
        F.asc_nulls_first("account_number")
    )


def load_completeness(
    details: DataFrame, bills: DataFrame, lines: DataFrame, notes: DataFrame
) -> DataFrame:
    """Report whether each staged bill is stored exactly once, with all its lines, a matching amount and a note."""
    note_flags = notes.select(
        F.col("claim_bill_id").alias("id"), F.lit(True).alias("noted")
    ).distinct()
    per_bill = bills.join(line_totals(lines), "id", "left").join(
        note_flags, "id", "left"
    )
    stored = per_bill.groupBy(F.col("control_number").alias("bill_number")).agg(
        F.count("*").alias("n_bills"),
        sum_money("total_allowed").alias("bill_allowed"),
        F.sum("n_lines").alias("stored_lines"),
        sum_money("line_allowed").alias("line_allowed"),
        F.max("noted").alias("noted"),
    )
    staged = staged_totals(details).withColumnsRenamed(
        {"n_lines": "staged_lines", "total_allowed": "staged_allowed"}
    )

    expected = F.col("staged_allowed")
    amounts_match = expected.eqNullSafe(F.col("bill_allowed")) & expected.eqNullSafe(
        F.col("line_allowed")
    )
    status = (
        F.when(F.col("n_bills").isNull(), "not_loaded")
        .when(F.col("n_bills") > 1, "loaded_twice")
        .when(F.col("stored_lines").isNull(), "no_lines")
        .when(F.col("stored_lines") != F.col("staged_lines"), "line_count_differs")
        .when(~amounts_match, "amount_differs")
        .when(F.col("noted").isNull(), "no_note")
        .otherwise("complete")
    )
    return staged.join(stored, "bill_number", "left").select(
        "bill_number",
        "staged_lines",
        "staged_allowed",
        count_or_zero("n_bills"),
        "bill_allowed",
        count_or_zero("stored_lines"),
        "line_allowed",
        status.alias("status"),
    )


def line_mismatches(
    details: DataFrame, bills: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return missing, extra or mismatched lines by sequence number, for bills that are both staged and stored."""
    staged = materialize(
        details.groupBy(
            "bill_number", parse_number("bill_sequence_id").alias("sequence_no")
        ).agg(
            F.count("*").alias("n_staged"),
            sum_money(parse_money("allowed")).alias("staged_allowed"),
        )
    )
    stored_bills = bills.select(
        F.col("id").alias("claim_bill_id"), F.col("control_number").alias("bill_number")
    )
    stored_lines = lines.join(
        semi_join(stored_bills, staged.select("bill_number")), "claim_bill_id"
    )
    stored = stored_lines.groupBy(
        "bill_number", F.col("line_sequence_no").alias("sequence_no")
    ).agg(
        F.count("*").alias("n_stored"),
        sum_money("final_allowance").alias("stored_allowed"),
    )

    problem = (
        F.when(F.col("n_stored").isNull(), "missing")
        .when(F.col("n_staged").isNull(), "extra")
        .when(F.col("n_staged") != F.col("n_stored"), "count_differs")
        .when(
            ~F.col("staged_allowed").eqNullSafe(F.col("stored_allowed")),
            "amount_differs",
        )
    )
    joined = semi_join(staged, stored_bills.select("bill_number")).join(
        stored, ["bill_number", "sequence_no"], "full"
    )
    return joined.filter(problem.isNotNull()).select(
        "bill_number",
        "sequence_no",
        count_or_zero("n_staged"),
        count_or_zero("n_stored"),
        "staged_allowed",
        "stored_allowed",
        problem.alias("problem"),
    )
