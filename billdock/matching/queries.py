"""Matching jobs that run against a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from billdock.extract.records import accepted_fields, read_accepted
from billdock.matching import clusters, masters, services, typos
from billdock.settings import ClaimScope
from billdock.sources.tables import read_table, read_tables
from billdock.sources.warehouse import Warehouse


def misspelled_provider_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new providers that are likely misspellings of a staged provider with the same tax id."""
    return typos.find_misspelled_providers(
        read_accepted(spark, data_dir), read_table(spark, data_dir, "provider_stage")
    )


def claim_number_near_matches(
    spark: SparkSession, data_dir: str, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """Suggest claims for unmatched claim numbers that differ by one substitution, deletion or insertion."""
    return typos.fuzzy_match_claim_numbers(
        read_accepted(spark, data_dir), read_table(spark, data_dir, "claims"), scope
    )


def incoming_duplicate_services(
    spark: SparkSession, data_dir: str, scope: ClaimScope = ClaimScope()
) -> DataFrame:
    """Find extract lines that duplicate a service already stored under another bill."""
    tables = read_tables(spark, data_dir, "claims", "bills", "bill_lines")
    return services.find_rebilled_services(
        read_accepted(spark, data_dir), *tables, scope
    )


def duplicate_bill_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored bills that share services and flag all but the original as duplicates."""
    return services.find_duplicate_groups(
        *read_tables(spark, data_dir, "bills", "bill_lines")
    )


def provider_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster published providers into organizations using transitive matches."""
    return clusters.cluster_providers(read_table(spark, data_dir, "providers"))


def claim_number_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster claim numbers for the same person and injury, across renumbering and name changes."""
    return clusters.cluster_claims_by_injury(
        accepted_fields(read_table(spark, data_dir, "extract_records"))
    )


def provider_master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the master tables and map each published, staged and listed provider to its practice's master record."""
    optional_tables = ("provider_listings", "provider_licences", "provider_reviews")
    with Warehouse.copy_of(spark, data_dir).transaction() as txn:
        txn.create_if_absent(*optional_tables)
        merge_result = masters.merge_providers(
            *map(txn.table, ("providers", "provider_stage", *optional_tables))
        )
        master_records = txn.replace("provider_masters", merge_result.masters)
        members = txn.replace("provider_master_members", merge_result.members)
    return members.join(master_records, "master_key").select(
        "source_table", "source_id", *master_records.columns
    )
