"""Maintain the provider dimension: stage new providers and publish them with suffixed tax ids."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.extract.fields import TARGET_WIDTHS
from billdock.functions.text import cut, is_blank, match_key, concat_with_space
from billdock.operators.concurrency import run_concurrently
from billdock.operators.joins import skew_join, anti_join, semi_join
from billdock.operators.numbering import next_id_above, number_rows, offset_in_group
from billdock.schemas import conform_to_schema
from billdock.sources.warehouse import Transaction

# Natural key of a provider. Suite, city, state and zip are not part of it.
IDENTITY_COLUMNS = ("provider_name", "address1", "tax_id")

SUFFIX_DIGITS = 4
LICENCE_WIDTH = 10
STATUS_NEW = 9


def provider_candidates(headers: DataFrame, *extra_columns: str) -> DataFrame:
    """Map each header's provider fields to the dimension's columns, passing through any `extra_columns`."""
    return headers.select(
        cut("provider_tax_id", TARGET_WIDTHS["provider_tax_id"]).alias("tax_id"),
        concat_with_space("provider_first_name", "provider_last_name").alias(
            "provider_name"
        ),
        F.col("provider_address1").alias("address1"),
        F.col("provider_address2").alias("address2"),
        cut("provider_city", TARGET_WIDTHS["provider_city"]).alias("city"),
        F.col("provider_state").alias("state"),
        cut("provider_zip", TARGET_WIDTHS["provider_zip"]).alias("zip"),
        *extra_columns,
    )


def find_new_providers(headers: DataFrame, stage: DataFrame) -> DataFrame:
    """Return the distinct providers in the headers that are not yet in the dimension."""
    join_keys = _keys(*IDENTITY_COLUMNS)
    candidates = provider_candidates(headers).distinct()
    return anti_join(
        candidates.withColumns(join_keys),
        stage.withColumns(join_keys).select(*join_keys),
    ).drop(*join_keys)


def suffix_usage(providers: DataFrame, stage: DataFrame | None = None) -> DataFrame:
    """Return the published provider count, next available suffix and suffix collision count per tax id.

    Gaps in the suffix sequence are not reused. Tax ids found only in `stage` are reported with zeros.
    """
    used_suffixes = _parse_suffixes(providers)
    if stage is not None:
        used_suffixes = used_suffixes.unionByName(
            stage.select("tax_id").dropna(), allowMissingColumns=True
        )
    return used_suffixes.groupBy("tax_id").agg(
        F.count("suffix").alias("n_published"),
        F.coalesce(F.max("suffix") + 1, F.lit(0)).alias("next_suffix"),
        (F.count("suffix") - F.count_distinct("suffix")).alias("n_collisions"),
    )


def with_suffixes(new_rows: DataFrame, next_suffixes: DataFrame) -> DataFrame:
    """Assign `tax_suffix` sequentially from each tax id's `next_suffix` (default 0), wrapping from 9999 to 0000.

    The ids in `new_rows` must be sequential and grouped by tax id, as assigned by `build_new_stage_rows`.
    """
    with_offset = offset_in_group(new_rows, "offset", "id", ["tax_id"])
    with_next_suffix = skew_join(
        with_offset, next_suffixes.select("tax_id", "next_suffix"), "tax_id"
    )
    suffix_number = (
        F.coalesce("next_suffix", F.lit(0)) + F.col("offset")
    ) % 10**SUFFIX_DIGITS
    suffix = F.lpad(suffix_number.cast("string"), SUFFIX_DIGITS, "0")
    return with_next_suffix.withColumn("tax_suffix", suffix).select(*new_rows.columns)


def suffixed_tax_id() -> Column:
    """Build a staged provider's published tax id, `<tax_id>-<tax_suffix>`."""
    return F.concat(
        "tax_id", F.lit("-"), F.coalesce("tax_suffix", F.lit("0" * SUFFIX_DIGITS))
    )


def with_licence(stage: DataFrame, licences: DataFrame) -> DataFrame:
    """Set each new provider's `license_number` to the lowest one reported for its name and tax id.

    Other rows keep the value from an earlier backfill, if any.
    """
    join_keys = _keys("provider_name", "tax_id")
    reported_licences = licences.filter(~is_blank("license_number")).withColumns(
        join_keys
    )
    licence_lookup = reported_licences.groupBy(*join_keys).agg(
        F.min("license_number").alias("reported")
    )
    existing_licence = (
        F.col("license_number") if "license_number" in stage.columns else F.lit(None)
    )
    licence = F.when(F.col("is_new") == 1, F.col("reported")).otherwise(
        existing_licence
    )
    joined = skew_join(stage.withColumns(join_keys), licence_lookup, list(join_keys))
    return joined.withColumn("license_number", licence).drop("reported", *join_keys)


def build_new_stage_rows(
    headers: DataFrame, stage: DataFrame, first_id: int
) -> DataFrame:
    """Build `provider_stage` rows for new providers, assigning ids in order of tax id, name and address."""
    new_providers = find_new_providers(headers, stage)
    numbered_rows = number_rows(
        new_providers, "id", order=new_providers.columns, first=first_id
    )
    return conform_to_schema(
        numbered_rows,
        "provider_stage",
        is_new=F.lit(1),
        **{name: name for name in numbered_rows.columns},
    )


def sync_provider_stage(txn: Transaction, headers: DataFrame) -> DataFrame:
    """Clear `is_new` on existing providers, append new providers with the flag set, and return the dimension."""
    txn.create_if_absent("provider_stage")
    stage = txn.table("provider_stage")
    _append_as_new(
        txn, lambda: build_new_stage_rows(headers, stage, next_id_above(stage))
    )
    return txn.table("provider_stage")


def publish_providers(
    txn: Transaction,
    headers: DataFrame,
    batch_id: int,
    suffix_overrides: DataFrame | None = None,
) -> DataFrame:
    """Sync the dimension, publish its new rows, report suffix collisions, and return the published rows.

    Suffixes continue from the highest published one, unless `suffix_overrides` has a `next_suffix` for the tax id.
    """
    txn.create_if_absent("provider_stage", "providers", "provider_licences")
    stage = txn.table("provider_stage")
    providers = txn.table("providers")
    first_stage_id, first_provider_id = run_concurrently(
        txn.spark, lambda: next_id_above(stage), lambda: next_id_above(providers)
    )

    def build_suffixed_rows() -> DataFrame:
        rows = build_new_stage_rows(headers, stage, first_stage_id)
        return with_suffixes(
            rows, _next_suffixes(providers, rows.select("tax_id"), suffix_overrides)
        )

    staged = _append_as_new(txn, build_suffixed_rows)
    address_mapping = {
        f"{prefix}_{field}": field
        for prefix in ("billing", "contact")
        for field in ("address1", "city", "state", "zip")
    }
    provider_rows = conform_to_schema(
        with_licence(staged, txn.table("provider_licences")),
        "providers",
        id=F.col("id") - first_stage_id + first_provider_id,
        state_license_no=cut("license_number", LICENCE_WIDTH),
        practice_name="provider_name",
        tax_id=suffixed_tax_id(),
        status=F.lit(STATUS_NEW),
        same_as_contact=F.lit(0),
        **address_mapping,
    )
    published = txn.append("providers", provider_rows)
    collision_candidates = semi_join(txn.table("providers"), published.select("tax_id"))
    txn.replace_batch(
        "tax_id_collisions", batch_id, find_tax_id_collisions(collision_candidates)
    )
    return published


def find_tax_id_collisions(providers: DataFrame) -> DataFrame:
    """Return `(tax_id, n_providers)` for each suffixed tax id shared by more than one published provider."""
    counts = (
        _filter_suffixed(providers)
        .groupBy("tax_id")
        .agg(F.count("*").alias("n_providers"))
    )
    return counts.filter(F.col("n_providers") > 1)


def _filter_suffixed(providers: DataFrame) -> DataFrame:
    return providers.filter(F.col("tax_id").rlike(rf"-[0-9]{{{SUFFIX_DIGITS}}}\z"))


def _parse_suffixes(providers: DataFrame) -> DataFrame:
    return _filter_suffixed(providers).select(
        F.left("tax_id", F.length("tax_id") - SUFFIX_DIGITS - 1).alias("tax_id"),
        F.right("tax_id", F.lit(SUFFIX_DIGITS)).try_cast("int").alias("suffix"),
    )


def _next_suffixes(
    providers: DataFrame, tax_ids: DataFrame, overrides: DataFrame | None
) -> DataFrame:
    """Compute `(tax_id, next_suffix)` from the published providers in `tax_ids` only. `overrides` take precedence."""
    used_suffixes = semi_join(_parse_suffixes(providers), tax_ids)
    next_suffixes = used_suffixes.groupBy("tax_id").agg(
        (F.max("suffix") + 1).alias("next_suffix")
    )
    if overrides is None:
        return next_suffixes
    overrides = (
        overrides.dropna(subset="next_suffix")
        .groupBy("tax_id")
        .agg(F.max("next_suffix").alias("next_suffix"))
    )
    return anti_join(next_suffixes, overrides.select("tax_id")).unionByName(overrides)


def _append_as_new(txn: Transaction, build_rows: Callable[[], DataFrame]) -> DataFrame:
    """Clear the existing `is_new` flags and append the new rows. Only the last sync's directory has flagged rows."""
    is_flagged = ~F.col("is_new").eqNullSafe(0)
    new_rows, _ = run_concurrently(
        txn.spark,
        build_rows,
        lambda: txn.rewrite(
            "provider_stage",
            affected=lambda rows: rows.filter(is_flagged),
            change=lambda rows: rows.withColumn("is_new", F.lit(0)),
        ),
    )
    # Align with the table's current schema, since a licence backfill may have added a column.
    return txn.append("provider_stage", new_rows.to(txn.table("provider_stage").schema))


def _keys(*columns: str) -> dict[str, Column]:
    return {f"{name}_key": match_key(name) for name in columns}
