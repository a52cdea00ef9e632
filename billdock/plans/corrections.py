"""Apply corrections to previously loaded bills and lines."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.extract.fields import DETAIL_COLUMNS, TARGET_WIDTHS
from billdock.functions.numbers import count_or_zero, parse_number
from billdock.functions.text import cut, match_key, null_if
from billdock.operators.joins import skew_join, anti_join, semi_join
from billdock.operators.pruning import in_range_of
from billdock.plans.batches import get_batch_bill_ids
from billdock.plans.bills import NO_PROVIDER, append_lines, as_bill_lines, line_totals
from billdock.plans.division import prune_to_batches
from billdock.schemas import MONEY
from billdock.sources.scratch import materialize
from billdock.sources.warehouse import Change, Transaction

LINE_AMOUNTS = ("charges", "final_allowance", "allowed", "fee_schedule", "ppo_discount")


def rescale_units(
    txn: Transaction, batch_ids: Sequence[int], divisor: int | Decimal
) -> None:
    """Divide `units` by `divisor` on all lines in the given batches. Not idempotent: each call divides again."""
    if divisor == 0:
        raise ValueError("The divisor must not be 0.")
    bill_ids = materialize(get_batch_bill_ids(txn.table("bills"), *batch_ids))
    scaled_units = (F.col("units") / F.lit(divisor)).cast(MONEY)
    _update_by_key(
        txn,
        "bill_lines",
        bill_ids,
        "claim_bill_id",
        lambda lines: prune_to_batches(lines, batch_ids),
        units=scaled_units,
    )


def remove_repeated_lines(txn: Transaction) -> DataFrame:
    """Deduplicate lines that differ only in their id, keeping the lowest id.

    Candidate duplicates are found using only ids and hashes, and only those rows are compared in full.
    Returns `(id, n_removed)` for each retained line that had duplicates.
    """
    lines = txn.table("bill_lines")
    value_columns = [name for name in lines.columns if name != "id"]
    hashes = lines.select("id", F.xxhash64(*value_columns).alias("hash"))
    candidate_ids = materialize(
        skew_join(
            hashes,
            hashes.groupBy("hash").count().filter("count > 1"),
            "hash",
            "left_semi",
        )
    )
    candidates = lines.join(candidate_ids, "id", "left_semi").select(
        "id", F.struct(*value_columns).alias("line")
    )
    with_first_id = skew_join(
        candidates,
        candidates.groupBy("line").agg(F.min("id").alias("first")),
        "line",
        "inner",
    )
    duplicates = materialize(
        with_first_id.filter(F.col("id") != F.col("first")).select("id", "first")
    )
    txn.rewrite(
        "bill_lines",
        affected=lambda rows: rows.join(duplicates, "id", "left_semi"),
        change=lambda rows: rows.join(duplicates, "id", "left_anti"),
    )
    return duplicates.groupBy("first").count().toDF("id", "n_removed")


def find_provider_links(bills: DataFrame, providers: DataFrame) -> DataFrame:
    """Return `(id, provider_id, n_candidates)` for each bill without a provider.

    A candidate provider has the bill's tax id and zip, and a street that is a prefix of the bill's address.
    The address is truncated to each street length known for that tax id and zip, which turns the prefix match
    into an equi-join and avoids comparing a large chain's bills with all of its locations.
    """
    join_keys = ["tax_id", "zip"]
    streets = providers.select(
        _link_key(cut("tax_id", TARGET_WIDTHS["provider_tax_id"])).alias("tax_id"),
        _link_key("billing_zip").alias("zip"),
        _link_key("billing_address1").alias("street"),
        "id",
    ).dropna()
    streets = streets.groupBy(*join_keys, "street").agg(
        F.min("id").alias("lowest"), F.count("*").alias("n")
    )
    street_lengths = streets.groupBy(*join_keys).agg(
        F.collect_set(F.length("street")).alias("lengths")
    )

    unlinked_bills = bills.filter(
        F.coalesce("provider_id", F.lit(NO_PROVIDER)) == NO_PROVIDER
    ).select(
        "id",
        _link_key("source_provider_tax_id").alias("tax_id"),
        _link_key("source_provider_zip").alias("zip"),
        _link_key("source_provider_address").alias("address"),
    )
    address_prefixes = (
        skew_join(
            unlinked_bills.drop("id").distinct(), street_lengths, join_keys, "inner"
        )
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("address"))
        .withColumn("street", F.left("address", "length"))
    )
    candidates = skew_join(
        address_prefixes, streets, [*join_keys, "street"], "inner"
    ).groupBy(*join_keys, "address")
    address_matches = candidates.agg(
        F.min("lowest").alias("lowest"), F.sum("n").alias("n_candidates")
    )
    return skew_join(unlinked_bills, address_matches, [*join_keys, "address"]).select(
        "id",
        F.coalesce("lowest", F.lit(NO_PROVIDER)).alias("provider_id"),
        count_or_zero("n_candidates"),
    )


def link_providers(txn: Transaction) -> DataFrame:
    """Assign each unlinked bill its lowest candidate provider id, and return the `find_provider_links` result."""
    links = materialize(find_provider_links(txn.table("bills"), txn.table("providers")))
    matched_links = links.filter(F.col("n_candidates") > 0)
    _update_by_key(
        txn, "bills", matched_links, "id", provider_id=F.col("new.provider_id")
    )
    return links


def latest_line_versions(accepted: DataFrame) -> DataFrame:
    """Return the latest record by arrival time for each bill number and sequence number."""
    version = F.struct(*DETAIL_COLUMNS, "icd9_1")
    grouped_lines = accepted.groupBy("bill_number", parse_number("bill_sequence_id"))
    return grouped_lines.agg(
        F.max_by(version, F.struct("arrived_at", "record_id")).alias("latest")
    ).select("latest.*")


def merge_resent_lines(txn: Transaction, accepted: DataFrame) -> DataFrame:
    """Upsert re-sent and late-arriving lines into existing bills by bill number, and recompute those bills' totals.

    Returns one row per matched bill, with the updated and inserted line counts and the new totals.
    """
    merge_keys = ["claim_bill_id", "line_sequence_no"]
    stored_bills = txn.table("bills").select("id", "control_number")
    stored_lines = txn.table("bill_lines")
    bill_id_lookup = stored_bills.toDF("claim_bill_id", "bill_number")
    resent_lines = materialize(
        as_bill_lines(
            latest_line_versions(accepted).join(bill_id_lookup, "bill_number")
        )
    )

    new_amounts = resent_lines.select(
        *merge_keys, F.struct(*LINE_AMOUNTS).alias("resent")
    )
    changed_lines = stored_lines.join(new_amounts, merge_keys).filter(
        ~F.struct(*LINE_AMOUNTS).eqNullSafe(F.col("resent"))
    )
    updates = materialize(changed_lines.select("id", "claim_bill_id", "resent.*"))
    _update_by_key(
        txn,
        "bill_lines",
        updates,
        "id",
        **{name: F.col(f"new.{name}") for name in LINE_AMOUNTS},
    )
    inserts = append_lines(
        txn, anti_join(resent_lines, stored_lines.select(*merge_keys))
    )

    totals = line_totals(
        semi_join(txn.table("bill_lines"), resent_lines.select("claim_bill_id"))
    )
    for name, lines in (("n_updated", updates), ("n_inserted", inserts)):
        totals = totals.join(
            lines.groupBy("claim_bill_id").count().toDF("id", name), "id", "left"
        )
    merge_summary = materialize(
        stored_bills.join(totals, "id").select(
            "id",
            "control_number",
            count_or_zero("n_updated"),
            count_or_zero("n_inserted"),
            F.col("line_charges").alias("total_charges"),
            F.col("line_allowed").alias("total_allowed"),
        )
    )
    _update_by_key(
        txn,
        "bills",
        merge_summary,
        "id",
        **{name: F.col(f"new.{name}") for name in ("total_charges", "total_allowed")},
    )
    return merge_summary


def _update_by_key(
    txn: Transaction,
    table: str,
    changes: DataFrame,
    key: str,
    prune: Change = lambda rows: rows,
    /,
    **values: Column,
) -> None:
    """Update the rows whose `key` is in `changes`. Expressions in `values` may reference `new.<column of changes>`.

    Only files in which a value actually changes are rewritten. `prune` can narrow the scan for those files.
    """
    keyed_changes = changes.select(key, F.struct("*").alias("new"))
    in_key_range = in_range_of(changes.select(key))
    has_changed = reduce(
        or_, (~value.eqNullSafe(F.col(name)) for name, value in values.items())
    )
    is_matched = F.col("new").isNotNull()
    assignments = {
        name: F.when(is_matched, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    txn.rewrite(
        table,
        affected=lambda rows: prune(rows)
        .filter(in_key_range)
        .join(keyed_changes, key)
        .filter(has_changed),
        change=lambda rows: rows.join(keyed_changes, key, "left")
        .withColumns(assignments)
        .select(*rows.columns),
    )


def _link_key(column: Column | str) -> Column:
    return null_if(match_key(column), "")
