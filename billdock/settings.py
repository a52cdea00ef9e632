"""Site-specific import configuration."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ClaimScope:
    """Restricts claim matching for an extract to one source system and one employer."""

    source_code: str = "SRC_A"
    employer_id: int = 712


@dataclass(frozen=True)
class ImportSettings:
    """Audit metadata, claim scope and source format conventions for an import.

    `implied_decimals` applies to amounts without a decimal point. Only stored accounts that start with
    `account_prefix` count as already loaded. `first_suffixes` holds `(tax_id, next_suffix)` rows; suffixes for new
    providers with those tax ids start at `next_suffix`, regardless of the providers already published.
    """

    batch_id: int = -25
    scope: ClaimScope = ClaimScope()
    client_id: int = 3
    description: str = "history import"
    account_suffix: str = "-01"
    inserted_by: str = "import"
    note_author: str = "dbo"
    implied_decimals: int = 0
    account_prefix: str = ""
    first_suffixes: DataFrame | None = None
