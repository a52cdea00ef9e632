"""Match bills to their injury claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.extract.records import accepted_fields
from billdock.functions.text import match_key
from billdock.operators.joins import skew_join
from billdock.operators.numbering import number_rows
from billdock.settings import ClaimScope
from billdock.sources.extract_files import write_record_texts
from billdock.sources.scratch import materialize
from billdock.sources.warehouse import Transaction


def has_source(scope: ClaimScope) -> Column:
    return match_key("source_code") == match_key(F.lit(scope.source_code))


def is_eligible(scope: ClaimScope) -> Column:
    return has_source(scope) & (F.col("employer_id") == scope.employer_id)


def eligible_claims(claims: DataFrame, scope: ClaimScope) -> DataFrame:
    """Return `(claim_key, claim_id)` for eligible claims, deduplicated by claim number, keeping the lowest id."""
    eligible = claims.filter(is_eligible(scope) & F.col("claim_no").isNotNull())
    return eligible.groupBy(match_key("claim_no").alias("claim_key")).agg(
        F.min("id").alias("claim_id")
    )


def with_claim_id(
    rows: DataFrame, claims: DataFrame, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """Add `claim_id`, looked up by `claim_number` and null if unmatched. The join never duplicates rows."""
    keyed_rows = rows.withColumn("claim_key", match_key("claim_number"))
    return skew_join(keyed_rows, eligible_claims(claims, scope), "claim_key").drop(
        "claim_key"
    )


def filter_unmatched_records(
    rows: DataFrame, claims: DataFrame, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    return (
        with_claim_id(rows, claims, scope)
        .filter(F.col("claim_id").isNull())
        .drop("claim_id")
    )


def match_headers(
    headers: DataFrame,
    claims: DataFrame,
    first_bill_id: int,
    scope: ClaimScope = ClaimScope(),
) -> DataFrame:
    """Add a descending bill id, the claim id, and a `missing_data` flag for headers with no matching claim.

    Every header is assigned an id, so bills that are not loaded leave gaps in the sequence.
    """
    sort_columns = [
        "bill_number",
        *(name for name in headers.columns if name != "bill_number"),
    ]
    numbered_headers = number_rows(
        headers, "claim_bill_id", order=sort_columns, first=first_bill_id, step=-1
    )
    matched_headers = with_claim_id(numbered_headers, claims, scope)
    return matched_headers.withColumn(
        "missing_data", F.when(F.col("claim_id").isNull(), True)
    )


def stage_matched_headers(
    txn: Transaction,
    headers: DataFrame,
    first_bill_id: int,
    scope: ClaimScope = ClaimScope(),
) -> DataFrame:
    return txn.replace(
        "staged_headers",
        match_headers(headers, txn.table("claims"), first_bill_id, scope),
    )


def missing_claimants(matched_headers: DataFrame) -> DataFrame:
    """Return the distinct claimants and injury dates that need a claim opened before their bills can load."""
    unmatched_headers = matched_headers.filter(F.col("claim_id").isNull())
    return unmatched_headers.select(
        "claim_id", "claimant_first_name", "claimant_last_name", "injury_date"
    ).distinct()


def tag_by_client(
    matched_rows: DataFrame, claims: DataFrame, client_id: int, comment: str
) -> DataFrame:
    """Add `comment` to the rows whose matched claim belongs to the given client."""
    tags = claims.filter(F.col("client_id") == client_id).select(
        F.col("id").alias("claim_id"), F.lit(comment).alias("comment")
    )
    return matched_rows.join(tags, "claim_id", "left").select(
        *matched_rows.columns, "comment"
    )


def export_unmatched_records(
    txn: Transaction, raw: DataFrame, scope: ClaimScope = ClaimScope()
) -> str:
    """Write the accepted records with no matching claim as a new extract, and return its directory.

    The unmatched claim numbers are computed first from a narrow projection. The result is usually small
    enough for Spark to broadcast, which avoids shuffling the long record texts.
    """
    accepted = accepted_fields(raw)
    unmatched_keys = materialize(
        filter_unmatched_records(
            accepted.select("claim_number").distinct(), txn.table("claims"), scope
        )
    )
    unmatched_records = accepted.join(unmatched_keys, "claim_number").select(
        "record_text"
    )
    return txn.replace_export(
        "unmatched_records",
        lambda output_dir: write_record_texts(unmatched_records, output_dir),
    )
