"""Bill record fields used by the import, and the staging columns derived from them."""

from billdock.operators.fixed_width import Span

RECORD_LENGTH = 2802

# The sender's record layout: start position and length of each field, ordered by position.
FIELDS = {
    "bill_date_inserted": Span(1, 8),
    "date_of_service": Span(9, 8),
    "cpt_code": Span(17, 17),
    "modifier1": Span(34, 2),
    "modifier2": Span(36, 2),
    "place_of_service": Span(38, 4),
    "units": Span(52, 3),
    "charges": Span(55, 12),
    "review_reductions": Span(67, 12),
    "allowed": Span(151, 12),
    "review_reduction_code": Span(163, 2),
    "ppo_discount": Span(229, 12),
    "claim_number": Span(241, 30),
    "claimant_last_name": Span(271, 30),
    "claimant_first_name": Span(301, 20),
    "person_number": Span(322, 11),
    "injury_date": Span(333, 8),
    "birth_date": Span(341, 8),
    "bill_number": Span(360, 22),
    "icd9_1": Span(382, 6),
    "icd9_2": Span(388, 6),
    "icd9_3": Span(394, 6),
    "icd9_4": Span(400, 6),
    "ppo_network": Span(406, 10),
    "provider_bill_date": Span(416, 8),
    "received_date": Span(424, 8),
    "provider_check_date": Span(448, 8),
    "provider_id": Span(466, 18),
    "provider_tax_id": Span(484, 11),
    "provider_last_name": Span(495, 30),
    "provider_first_name": Span(525, 20),
    "provider_mi": Span(545, 1),
    "provider_address1": Span(546, 30),
    "provider_address2": Span(576, 30),
    "provider_city": Span(606, 20),
    "provider_state": Span(626, 2),
    "provider_zip": Span(628, 10),
    "reviewed_state": Span(927, 2),
    "facility_flag": Span(1163, 2),
    "adjustment_reason_code": Span(1737, 3),
    "drg_code": Span(1740, 3),
    "bill_sequence_id": Span(2196, 6),
    "admit_date": Span(2234, 8),
    "service_from": Span(2242, 8),
    "service_to": Span(2250, 8),
    "bill_type_code": Span(2258, 3),
    "discharge_status": Span(2262, 2),
    "patient_account": Span(2315, 20),
    "billed_code": Span(2361, 17),
    "line_sequence_no": Span(2520, 10),
    "revenue_code": Span(2735, 4),
    "state_code1": Span(2779, 4),
    "state_code2": Span(2783, 4),
    "state_code3": Span(2787, 4),
    "state_code4": Span(2791, 4),
    "state_code5": Span(2795, 4),
    "state_code6": Span(2799, 4),
}

STATE_CODE_SLOTS = tuple(f"state_code{slot}" for slot in range(1, 7))

# Fields that must be parseable for a record to load, grouped by conversion type.
REQUIRED_DATES = ("bill_date_inserted", "injury_date", "birth_date")
OPTIONAL_DATES = (
    "provider_bill_date",
    "received_date",
    "provider_check_date",
    "admit_date",
    "service_from",
    "service_to",
)
INTEGERS = ("line_sequence_no", "bill_sequence_id")
AMOUNTS = ("units", "charges", "allowed", "ppo_discount")
# Fields that may be sent with an implied decimal point.
MONEY_FIELDS = ("charges", "review_reductions", "allowed", "ppo_discount")

DETAIL_COLUMNS = (
    "record_id",
    "date_of_service",
    "cpt_code",
    "modifier1",
    "modifier2",
    "place_of_service",
    "units",
    "charges",
    "review_reductions",
    "allowed",
    "ppo_discount",
    "billed_code",
    "revenue_code",
    "bill_number",
    "claim_number",
    "line_sequence_no",
    "bill_sequence_id",
    "review_reduction_code",
    "state_code",
)

HEADER_COLUMNS = (
    "bill_date_inserted",
    "claim_number",
    "bill_number",
    "icd9_1",
    "icd9_2",
    "icd9_3",
    "icd9_4",
    "ppo_network",
    "provider_bill_date",
    "received_date",
    "provider_check_date",
    "provider_id",
    "provider_tax_id",
    "provider_last_name",
    "provider_first_name",
    "provider_mi",
    "provider_address1",
    "provider_address2",
    "provider_city",
    "provider_state",
    "provider_zip",
    "reviewed_state",
    "adjustment_reason_code",
    "drg_code",
    "admit_date",
    "service_from",
    "service_to",
    "bill_type_code",
    "form_type",
    "discharge_status",
    "patient_account",
    "claimant_last_name",
    "claimant_first_name",
    "injury_date",
    "birth_date",
)

# Widths of the claim system's columns that are narrower than the values loaded into them.
TARGET_WIDTHS = {
    "provider_city": 15,
    "provider_zip": 5,
    "provider_tax_id": 9,
    "provider_address": 50,
    "billed_code": 11,
}
