"""Data quality checks for staged providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billdock.functions.text import is_blank, match_key
from billdock.operators.joins import anti_join
from billdock.plans.providers import suffixed_tax_id


def missing_tax_data(staged: DataFrame) -> DataFrame:
    """Return staged providers that are missing a tax id or suffix."""
    flagged = staged.select(
        "id",
        "provider_name",
        "tax_id",
        "tax_suffix",
        "is_new",
        is_blank("tax_id").alias("no_tax_id"),
        F.col("tax_suffix").isNull().alias("no_suffix"),
    )
    return flagged.filter(F.col("no_tax_id") | F.col("no_suffix"))


def find_unpublished_providers(staged: DataFrame, providers: DataFrame) -> DataFrame:
    """Return staged providers with no published row matching on name and suffixed tax id."""
    expected = staged.select(
        "id", "provider_name", suffixed_tax_id().alias("expected_tax_id"), "is_new"
    )
    keyed = expected.withColumns(
        {
            "tax_key": match_key("expected_tax_id"),
            "name_key": match_key("provider_name"),
        }
    )
    published = providers.select(
        match_key("tax_id").alias("tax_key"),
        match_key("practice_name").alias("name_key"),
    )
    return anti_join(keyed, published).select(*expected.columns)
