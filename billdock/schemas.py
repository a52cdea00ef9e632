"""Declared schemas for the raw extract and the claims system tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"

TABLES: dict[str, dict[str, str]] = {
    "extract_records": {
        "record_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
        "record_text": "string",
    },
    "record_layout": {
        "layout_row": "bigint",
        "field_name": "string",
        "field_length": "int",
        "attribute": "string",
        "usage_note": "string",
        "start_byte": "int",
        "end_byte": "int",
    },
    "claims": {
        "id": "bigint",
        "claim_no": "string",
        "source_code": "string",
        "employer_id": "bigint",
        "client_id": "bigint",
    },
    "client_accounts": {
        "id": "bigint",
        "source_code": "string",
        "client_name": "string",
    },
    "import_batches": {
        "id": "bigint",
        "client_id": "bigint",
        "employer_id": "bigint",
        "status": "int",
        "document_reference": "string",
    },
    "provider_stage": {
        "id": "bigint",
        "tax_id": "string",
        "provider_name": "string",
        "last_name": "string",
        "first_name": "string",
        "address1": "string",
        "address2": "string",
        "city": "string",
        "state": "string",
        "zip": "string",
        "tax_suffix": "string",
        "is_new": "int",
    },
    "providers": {
        "id": "bigint",
        "state_license_no": "string",
        "practice_name": "string",
        "billing_address1": "string",
        "billing_city": "string",
        "billing_state": "string",
        "billing_zip": "string",
        "contact_address1": "string",
        "contact_city": "string",
        "contact_state": "string",
        "contact_zip": "string",
        "tax_id": "string",
        "status": "int",
        "same_as_contact": "int",
    },
    "provider_licences": {
        "provider_name": "string",
        "tax_id": "string",
        "license_number": "string",
    },
    "provider_listings": {
        "id": "bigint",
        "provider_name": "string",
        "address1": "string",
        "city": "string",
        "state": "string",
        "zip": "string",
        "tax_id": "string",
        "license_number": "string",
    },
    "provider_reviews": {
        "id": "bigint",
        "reviewed_on": "date",
        "listing_a": "bigint",
        "listing_b": "bigint",
        "same_practice": "int",
    },
    "code_lists": {"start_byte": "int", "code": "string", "description": "string"},
    "bills": {
        "id": "bigint",
        "batch_id": "bigint",
        "account_number": "string",
        "claim_id": "bigint",
        "client_received_date": "date",
        "inserted_by": "string",
        "date_inserted": "date",
        "total_charges": MONEY,
        "total_allowed": MONEY,
        "service_from": "date",
        "service_to": "date",
        "provider_id": "bigint",
        "provider": "string",
        "control_number": "string",
        "source_claim_number": "string",
        "source_provider_name": "string",
        "source_practice_name": "string",
        "source_provider_address": "string",
        "source_provider_city": "string",
        "source_provider_state": "string",
        "source_provider_zip": "string",
        "source_provider_tax_id": "string",
        "provider_check_number": "string",
        "provider_check_date": "date",
        "provider_check_amount": MONEY,
        "attachment_info": "string",
        "is_duplicate": "int",
        "reviewed_state": "string",
        "patient_account": "string",
    },
    "bill_ext": {"claim_bill_id": "bigint"},
    "bill_lines": {
        "id": "bigint",
        "control_number": "string",
        "claim_bill_id": "bigint",
        "line_sequence_no": "int",
        "date_of_service": "date",
        "billed_code": "string",
        "cpt_code": "string",
        "modifier1": "string",
        "modifier2": "string",
        "units": MONEY,
        "charges": MONEY,
        "final_allowance": MONEY,
        "place_of_service": "string",
        "cpt_code_desc": "string",
        "additional_note": "string",
        "eob": "string",
        "allowed": MONEY,
        "fee_schedule": MONEY,
        "icd9_1": "string",
        "rx_days_supply": "int",
        "ppo_discount": MONEY,
    },
    "bill_notes": {
        "id": "bigint",
        "noted_at": "timestamp_ntz",
        "claim_bill_id": "bigint",
        "is_locked": "int",
        "notes": "string",
        "author": "string",
    },
}

# Child tables that reference a bill through the `claim_bill_id` foreign key.
BILL_CHILD_TABLES = ("bill_ext", "bill_lines", "bill_notes")


def get_columns(table: str) -> list[str]:
    return list(TABLES[table])


def get_key_column(table: str) -> str:
    """Return the first column, the primary key of every table except `provider_licences` and `code_lists`."""
    return get_columns(table)[0]


def get_ddl(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLES[table].items())


def conform_to_schema(
    rows: DataFrame, table: str, /, **values: Column | str
) -> DataFrame:
    """Project `rows` onto the schema of `table`, taking columns from `values` and filling the rest with nulls."""
    unknown_columns = values.keys() - TABLES[table].keys()
    if unknown_columns:
        raise ValueError(
            f"{table} has no column named {', '.join(sorted(unknown_columns))}"
        )
    exprs = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in values.items()
    }
    null = F.lit(None)
    return rows.select(
        *(
            exprs.get(name, null).cast(dtype).alias(name)
            for name, dtype in TABLES[table].items()
        )
    )
