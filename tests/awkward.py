"""Generate random tables from small pools of adversarial values, so that edge cases and collisions are common.

All names and numbers are synthetic, and the malformed records are intentional.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from billdock.extract.fields import STATE_CODE_SLOTS
from tests.builders import make_record

BILL_NUMBERS = [f"B{number}" for number in range(70)] + ["b1", "B 1", "Bé", "B\t1"]
CLAIM_NUMBERS = [
    "C1",
    "c1",
    "C2",
    "C3",
    "C4",
    "C12",
    "C21",
    "CÉ1",
    "cé1",
    "C",
    "X9",
    "C1\t",
    "",
]
TAX_IDS = ["070000417", "000000001", "000000002", "ab0000003", "00000", ""]
NAMES = [
    "Oak Clinic",
    "OAK CLINIC",
    "Oak Clinik",
    "Oak Clnc",
    "Öak Clinic",
    "Elm Care",
    "Elm 🙂 Care",
    "E",
    "",
]
LONG_STREET = "9 A Very Long Street Name Road"
STREETS = [
    "1 Test St",
    "1 TEST ST",
    "1 Test",
    "1 Test St North",
    "2% Way",
    "2_ Way",
    LONG_STREET,
    "",
]
CODES = [
    "99213",
    "99-213",
    "a1",
    "A1",
    "12345678901234",
    "12345678901299",
    "12345678901",
    "-",
    "",
]
DATES = [
    "20240229",
    "20231231",
    "20240301",
    "20240115",
    "17530101",
    "19000101",
    "99991231",
]
BAD_DATES = [
    "20230229",
    "17521231",
    "2024011",
    "2024 101",
    "20241301",
    "2024010\n",
    "２０２４０１０１",
    "ABC",
]
AMOUNTS = [
    "100",
    "+00000100.00",
    "100.",
    "80.005",
    "80.00495",
    "-80.005",
    ".5",
    "-.00005",
    "0",
    "900000000000",
    "",
]
BAD_AMOUNTS = [".", "+", "1.2.3", "1e3", "1,00", "$5", "1 2", "5\t", "5\n", "٥", "5-"]
SEQUENCES = [
    "000001",
    "000001",
    "1",
    "000002",
    "+00002",
    "000003",
    "000004",
    "001000",
    "-1",
    "",
]
MONEY = [
    Decimal(text)
    for text in ("100", "100", "100", "80.005", "80.01", "0.5", "0.005", "0", "-80.005")
] + [None]
STORED_DATES = [date(2024, 2, 29), date(2023, 12, 31), None]
BATCH_IDS = [-18, -18, -18, -10, -9, -3, 7, None]
FILES = ["a.txt", "B.txt", "a b+c%20.txt", "dir/é.txt", "_hidden", "007", ""]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    bill_ids = rng.sample(range(-150, 40), 70)
    # Include orphaned foreign keys, one of them below the lowest stored bill ID.
    referenced_ids = [*bill_ids[5:], min(bill_ids) - 1, 999]
    return {
        "extract_records": _generate_extract_records(rng),
        "record_layout": _build_record_layout(),
        **_generate_claim_tables(rng),
        **_generate_provider_tables(rng),
        "bills": [_generate_bill(rng, bill_id) for bill_id in bill_ids],
        "bill_lines": _generate_bill_lines(rng, referenced_ids),
        "bill_ext": [{"claim_bill_id": bill_id} for bill_id in referenced_ids[10:]],
        "bill_notes": [
            {"id": bill_id, "claim_bill_id": rng.choice([bill_id] * 5 + [None])}
            for bill_id in referenced_ids[10:]
        ],
    }


def _random_row(rng: Random, **pools: list) -> dict:
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _stored_value_pool(texts: list[str]) -> list[str | None]:
    return [*texts, *texts, *texts, *(text + " " for text in texts[:2]), None]


def _random_header(rng: Random) -> dict[str, str]:
    optional_dates = [*DATES[:4], "00000000", "0", ""]
    return _random_row(
        rng,
        claim_number=CLAIM_NUMBERS + ["C1"] * 8,
        bill_date_inserted=[*DATES, ""],
        injury_date=[*DATES, ""],
        birth_date=[*DATES, ""],
        person_number=[*(f"p{number}" for number in range(12)), "P1", ""],
        claimant_last_name=["Doe", "DOE", "Döe", ""],
        claimant_first_name=["Pat", ""],
        provider_bill_date=optional_dates,
        received_date=optional_dates,
        provider_check_date=optional_dates,
        service_from=optional_dates,
        provider_tax_id=[*TAX_IDS, "07-0000417", "07000041799", "07-00004 -"],
        provider_first_name=["", "", "", "Al"],
        provider_last_name=NAMES,
        provider_address1=STREETS,
        provider_address2=["", "", "Suite 1", "A Long Second Line Of Address"],
        provider_city=["Town", "A Town With A Name 1", "A Town With A Name 2"],
        provider_zip=["00001", "00001-0002", "0000a", ""],
        icd9_1=["724.2", ""],
        ppo_network=["NET", "net", ""],
        reviewed_state=["CA", "ca", "TX", ""],
        facility_flag=["IP", "op", "ER", ""],
        drg_code=["000", "00", ""],
        bill_type_code=["131", ""],
        patient_account=["", "", 'a,"b"', "a\rb", "a\nb", "\ufeffa"],
    )


def _random_record_text(
    rng: Random, bill_number: str, header: dict[str, str]
) -> str | None:
    line = _random_row(
        rng,
        bill_sequence_id=SEQUENCES,
        line_sequence_no=["9999999999", "-5", ""],
        date_of_service=DATES[:2] * 8 + BAD_DATES + ["00000000", ""],
        cpt_code=CODES,
        billed_code=CODES + CODES[:1] * 8,
        modifier1=["00", "25", ""],
        units=["001", "001", "003", "1.5", "000", "-1", ""],
        charges=AMOUNTS,
        allowed=AMOUNTS,
        ppo_discount=["", "0", "19.995"],
        review_reductions=["", "0", "19.995", "1e3", "."],
        **dict.fromkeys(STATE_CODE_SLOTS, ["0000", "00A", "G1", "g1", " G2", ""]),
    )
    invalid_fields = _random_row(
        rng,
        charges=BAD_AMOUNTS,
        birth_date=[*BAD_DATES, "00000000"],
        admit_date=BAD_DATES,
    )
    invalid_fields |= _random_row(
        rng, bill_sequence_id=["1.0", "+", "x"], bill_number=[""]
    )
    overrides = {
        name: value
        for name, value in (_random_header(rng) | invalid_fields).items()
        if rng.random() < 0.008
    }
    text = make_record(**{"bill_number": bill_number} | header | line | overrides)
    malformed_texts = [
        None,
        "",
        "   ",
        "\t",
        text[:370],
        text[:2198],
        text.rstrip(" "),
        text + "tail",
        " " + text,
    ]
    return rng.choice(malformed_texts) if rng.random() < 0.08 else text


def _generate_extract_records(rng: Random) -> list[dict]:
    start = datetime(2024, 3, 11)
    delays = [
        timedelta(0),
        timedelta(hours=240),
        timedelta(hours=480, microseconds=1),
        timedelta(days=21),
    ]
    rows = []
    for bill_number in BILL_NUMBERS:
        header = _random_header(rng)
        for _ in range(rng.choice([1, 1, 2, 3])):
            metadata = _random_row(
                rng, file_name=FILES, arrived_at=[start + delay for delay in delays]
            )
            for _ in range(rng.randint(1, 4)):
                rows += [
                    metadata
                    | {"record_text": _random_record_text(rng, bill_number, header)}
                ] * rng.choice([1] * 9 + [2])
            header = _random_header(rng) if rng.random() < 0.2 else header
    return [
        row | {"record_id": record_id}
        for row, record_id in zip(rows, rng.sample(range(5000), len(rows)))
    ]


def _build_record_layout() -> list[dict]:
    fields = [
        ("Bill Number", 360, 22, "AN", 'quoted "as keyed", with a comma'),
        ("Service Date", 9, 8, "DT", " padded "),
        ("service-date", 9, 8, "DT", ""),
        ("Service/Date", 1, 8, "dt", "two\nlines"),
        ("Charges", 55, 12, "SN9.2", "two\r\nlines"),
        ("Review Cut", 67, 12, "SN9.2", "back\\slash\\"),
        ("Sequence", 2196, 6, "N6", "lone\rreturn"),
        ("Surname `é`.1", 495, 30, "AN", None),
        ("State", 927, 2, "DV", "#1"),
        ("Past The End", 2800, 20, "N3", None),
        ("Before The Start", -1, 6, "N3", None),
        ("", 5, 0, "AN", None),
    ]
    columns = ("field_name", "start_byte", "field_length", "attribute", "usage_note")
    return [
        dict(
            zip(columns, field),
            layout_row=100 - 3 * index,
            end_byte=field[1] + field[2] - (index != 4),
        )
        for index, field in enumerate(fields)
    ]


def _generate_claim_tables(rng: Random) -> dict[str, list[dict]]:
    sources = ["SRC_A", "SRC_A", "src_a ", " SRC_A", "SRCXA", None]
    clients = [3, 61, 61, 5, None]
    pools = {
        "claim_no": _stored_value_pool(CLAIM_NUMBERS),
        "source_code": sources,
        "employer_id": [712, 712, 1, None],
    }
    valid_claim = {
        "id": 1,
        "claim_no": "C1",
        "source_code": "SRC_A",
        "employer_id": 712,
        "client_id": 61,
    }
    return {
        "claims": [
            valid_claim,
            *(
                _random_row(rng, id=[number], client_id=clients, **pools)
                for number in range(2, 36)
            ),
        ],
        "client_accounts": [
            _random_row(
                rng, id=[number], source_code=sources, client_name=["Payer", None]
            )
            for number in (3, 61, 62)
        ],
        "import_batches": [
            _random_row(rng, id=[number], client_id=clients)
            for number in (-19, -18, -10, -9, 7)
        ],
    }


def _generate_provider_tables(rng: Random) -> dict[str, list[dict]]:
    names = _stored_value_pool([" " + name for name in NAMES] + ["Al Oak Clinic"])
    streets = _stored_value_pool(STREETS)
    suffixes = [
        "-0000",
        "-0001",
        "-0001",
        "-0007",
        "-9998",
        "-12",
        "-00001",
        "-A-0003",
        "-0001 ",
        "-0002\n",
        "",
    ]
    suffixed_tax_ids = [
        tax_id + suffix for tax_id in TAX_IDS for suffix in suffixes
    ] + [None]
    identity_pools = {"provider_name": names, "tax_id": _stored_value_pool(TAX_IDS)}
    stage_pools = {
        "address1": streets,
        "tax_suffix": ["0000", "0001", "", None],
        "is_new": [0, 1, None],
    }
    address_pools = {
        "billing_address1": streets,
        "billing_zip": _stored_value_pool(["00001", "0000A", ""]),
    }
    licences = ["L2", "L10", "l1", " L3", "L000000000012", "", " ", None]
    return {
        "provider_stage": [
            _random_row(rng, id=[3 * number], **identity_pools, **stage_pools)
            for number in range(90)
        ],
        "providers": [
            _random_row(
                rng,
                id=[2 * number],
                tax_id=suffixed_tax_ids,
                practice_name=names,
                **address_pools,
            )
            for number in range(50)
        ],
        "provider_licences": [
            _random_row(rng, license_number=licences, **identity_pools)
            for _ in range(90)
        ],
    }


def _generate_bill(rng: Random, bill_id: int) -> dict:
    bill_number = rng.choice([*BILL_NUMBERS[:40], "gone", "", None])
    return _random_row(
        rng,
        id=[bill_id],
        batch_id=BATCH_IDS,
        control_number=[bill_number],
        account_number=[f"{bill_number}-01"] * 4 + [f"{bill_number}-01 ", "", None],
        claim_id=[1, 1, 1, 1, 2, 3, 4, 999, None],
        date_inserted=[*STORED_DATES, date(2024, 2, 1)],
        total_charges=MONEY,
        total_allowed=MONEY,
        provider_id=[-1, -1, -1, 4, None],
        provider=[*TAX_IDS, *TAX_IDS[:1] * 4, None],
        source_provider_tax_id=_stored_value_pool(TAX_IDS),
        source_provider_zip=_stored_value_pool(["00001", "0000a", ""]),
        source_provider_address=_stored_value_pool(STREETS),
    )


def _generate_bill_lines(rng: Random, bill_ids: list[int]) -> list[dict]:
    units = [
        Decimal(text)
        for text in ("1", "1", "1", "3", "100", "-200", "150", "0.005", "0")
    ] + [None]
    rows = []
    for _ in range(220):
        line = _random_row(
            rng,
            claim_bill_id=[*bill_ids, None],
            line_sequence_no=[1, 1, 2, 3, 0, None],
            date_of_service=STORED_DATES,
            cpt_code=[*CODES, *CODES[:1] * 12, None],
            units=units,
            **dict.fromkeys(
                (
                    "charges",
                    "final_allowance",
                    "allowed",
                    "fee_schedule",
                    "ppo_discount",
                ),
                MONEY,
            ),
        )
        rows += [line] * rng.choice([1] * 8 + [2, 3])
    return [
        row | {"id": line_id}
        for row, line_id in zip(rows, rng.sample(range(1, 5000), len(rows)))
    ]
