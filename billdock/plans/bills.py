"""Load staged headers and lines as bills, bill lines, notes and extension rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billdock.extract.fields import TARGET_WIDTHS
from billdock.functions.numbers import parse_money, parse_number, sum_money
from billdock.functions.text import cut, concat_with_space
from billdock.operators.joins import skew_join, anti_join
from billdock.operators.numbering import next_id_above, next_negative_id, renumber
from billdock.operators.pruning import filter_by_partition_ranges
from billdock.plans.division import append_bill_children
from billdock.schemas import BILL_CHILD_TABLES, conform_to_schema
from billdock.settings import ImportSettings
from billdock.sources.warehouse import Snapshot, Transaction

NO_PROVIDER = -1


def staged_totals(details: DataFrame) -> DataFrame:
    """Aggregate staged lines into `n_lines`, `total_charges` and `total_allowed` per bill number."""
    return details.groupBy("bill_number").agg(
        F.count("*").alias("n_lines"),
        sum_money(parse_money("charges")).alias("total_charges"),
        sum_money(parse_money("allowed")).alias("total_allowed"),
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate stored lines into `n_lines`, `line_charges` and `line_allowed` per bill `id`."""
    return lines.groupBy(F.col("claim_bill_id").alias("id")).agg(
        F.count("*").alias("n_lines"),
        sum_money("charges").alias("line_charges"),
        sum_money("final_allowance").alias("line_allowed"),
    )


def next_bill_id(tables: Snapshot) -> int:
    """Return the next negative id below all existing bill ids."""
    return next_negative_id(tables.table("bills").select("id"))


def next_unused_bill_id(tables: Snapshot) -> int:
    """Return the next bill id that is also below those of orphaned child rows, so they never link to a new bill."""
    return next_negative_id(
        *(tables.table(name).select("id") for name in ("bills", "bill_notes")),
        *(tables.table(name).select("claim_bill_id") for name in BILL_CHILD_TABLES),
    )


def provider_address() -> Column:
    """Concatenate a header's two address lines for the bill's single address column."""
    return F.rtrim(concat_with_space("provider_address1", "provider_address2"))


def filter_new_accounts(
    rows: DataFrame, bills: DataFrame, settings: ImportSettings
) -> DataFrame:
    """Derive `account_number` from the bill number and drop rows whose account already exists in `bills`."""
    rows_with_account = rows.withColumn(
        "account_number", F.concat("bill_number", F.lit(settings.account_suffix))
    )
    existing_accounts = bills.select("account_number").filter(
        F.col("account_number").startswith(settings.account_prefix)
    )
    return anti_join(
        rows_with_account,
        filter_by_partition_ranges(
            existing_accounts, rows_with_account.select("account_number")
        ),
    )


def load_bills(
    txn: Transaction,
    matched_headers: DataFrame,
    details: DataFrame,
    settings: ImportSettings,
) -> DataFrame:
    """Append one bill per header that has a matching claim and a new account number."""
    new_headers = filter_new_accounts(
        matched_headers.filter(F.col("claim_id").isNotNull()),
        txn.table("bills"),
        settings,
    )
    tax_id = cut("provider_tax_id", TARGET_WIDTHS["provider_tax_id"])
    provider_name = concat_with_space("provider_last_name", "provider_first_name")
    bills = conform_to_schema(
        skew_join(new_headers, staged_totals(details), "bill_number", "inner"),
        "bills",
        id="claim_bill_id",
        batch_id=F.lit(settings.batch_id),
        account_number="account_number",
        claim_id="claim_id",
        client_received_date="received_date",
        inserted_by=F.lit(settings.inserted_by),
        date_inserted="provider_bill_date",
        total_charges="total_charges",
        total_allowed="total_allowed",
        service_from="service_from",
        service_to="service_to",
        provider_id=F.lit(NO_PROVIDER),
        provider=tax_id,
        control_number="bill_number",
        source_claim_number="claim_number",
        source_provider_name=provider_name,
        source_practice_name=provider_name,
        source_provider_address=cut(
            provider_address(), TARGET_WIDTHS["provider_address"]
        ),
        source_provider_city="provider_city",
        source_provider_state="provider_state",
        source_provider_zip=cut("provider_zip", TARGET_WIDTHS["provider_zip"]),
        source_provider_tax_id=tax_id,
        provider_check_amount="total_allowed",
        is_duplicate=F.lit(0),
        reviewed_state="reviewed_state",
    )
    return txn.append("bills", bills)


def get_bill_headers(matched_headers: DataFrame, bills: DataFrame) -> DataFrame:
    """Return the headers that `bills` were loaded from."""
    return matched_headers.join(
        bills.select(F.col("id").alias("claim_bill_id")), "claim_bill_id", "left_semi"
    )


def as_bill_lines(details: DataFrame) -> DataFrame:
    """Map staged lines with `claim_bill_id` and `icd9_1` to the `bill_lines` schema, using `record_id` as `id`."""
    allowed_before_discount = parse_money("allowed") + parse_money("ppo_discount")
    return conform_to_schema(
        details,
        "bill_lines",
        id="record_id",
        control_number=F.concat("bill_number", "bill_sequence_id"),
        claim_bill_id="claim_bill_id",
        line_sequence_no=parse_number("bill_sequence_id"),
        date_of_service="date_of_service",
        billed_code=cut("billed_code", TARGET_WIDTHS["billed_code"]),
        cpt_code="billed_code",
        modifier1="modifier1",
        modifier2="modifier2",
        units=parse_money("units"),
        charges=parse_money("charges"),
        final_allowance=parse_money("allowed"),
        eob="review_reduction_code",
        allowed=allowed_before_discount,
        fee_schedule=allowed_before_discount,
        icd9_1="icd9_1",
        ppo_discount=parse_money("ppo_discount"),
    )


def append_lines(
    txn: Transaction, lines: DataFrame, first_id: int | None = None
) -> DataFrame:
    """Assign new consecutive ids to the lines and append them to `bill_lines`."""
    numbered_lines = renumber(
        lines, "id", first_id or next_id_above(txn.table("bill_lines"))
    )
    return append_bill_children(txn, "bill_lines", numbered_lines)


def load_lines(
    txn: Transaction,
    matched_headers: DataFrame,
    details: DataFrame,
    new_bills: DataFrame,
    first_id: int | None = None,
) -> DataFrame:
    """Append the staged lines of `new_bills`. Lines of previously loaded bills are skipped."""
    headers = get_bill_headers(matched_headers, new_bills).select(
        "bill_number", "claim_bill_id", "icd9_1"
    )
    return append_lines(
        txn, as_bill_lines(details.join(headers, "bill_number")), first_id
    )


def load_notes(
    txn: Transaction,
    matched_headers: DataFrame,
    new_bills: DataFrame,
    settings: ImportSettings,
) -> DataFrame:
    """Append a locked note per new bill with its bill type and PPO network, which have no column in `bills`."""
    notes = conform_to_schema(
        get_bill_headers(matched_headers, new_bills),
        "bill_notes",
        id="claim_bill_id",
        noted_at=F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()),
        claim_bill_id="claim_bill_id",
        is_locked=F.lit(1),
        notes=F.concat(
            F.lit("BillType: "),
            "bill_type_code",
            F.lit("\r\nPPO Network: "),
            "ppo_network",
        ),
        author=F.lit(settings.note_author),
    )
    return append_bill_children(txn, "bill_notes", notes)


def backfill_extensions(txn: Transaction) -> DataFrame:
    """Append a `bill_ext` row for every bill that is missing one, across all batches."""
    bill_ids = txn.table("bills").select(F.col("id").alias("claim_bill_id"))
    return append_bill_children(
        txn,
        "bill_ext",
        bill_ids.join(txn.table("bill_ext"), "claim_bill_id", "left_anti"),
    )
