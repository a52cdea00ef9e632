import pytest

from billdock.cli import main
from billdock.sources.warehouse import Warehouse
from tests.builders import make_claim, make_extract_rows, make_record, values


@pytest.fixture
def root(spark, tables_of, tmp_path) -> str:
    main(["init", str(tmp_path / "warehouse"), tables_of(claims=[make_claim(1, "C1")])])
    return str(tmp_path / "warehouse")


@pytest.fixture
def file(tmp_path) -> str:
    (tmp_path / "week.txt").write_text(
        make_record(units="300")
        + "\n"
        + make_record(bill_number="B2", claim_number="C2")
    )
    return str(tmp_path / "week.txt")


def test_import_audit_correct_and_purge(spark, root, file, tmp_path, capsys):
    main(["ingest", root, file])
    main(["import", root, "--batch-id", "-7"])
    main(
        [
            "run",
            root,
            "reconcile_totals_strict",
            "batch_id=-7",
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "report")), "bill_number") == ["B2"]

    main(["rescale-units", root, "--batch-ids", "-7", "-8", "--divisor", "100"])
    main(
        [
            "sql",
            root,
            "SELECT b.account_number, units FROM bills b JOIN bill_lines ON claim_bill_id = b.id",
        ]
    )
    assert "|B1-01         |3.0000|" in capsys.readouterr().out

    main(["purge", root, "--batch-id", "-7"])
    assert Warehouse(spark, root).table("bill_lines").isEmpty()
    main(["unused", root])
    assert "/data/bill_lines/" in capsys.readouterr().out


def test_preview_filters_claims_by_employer_id(spark, tables_of, capsys):
    claims = [make_claim(111, "C1"), make_claim(222, "C1", employer_id=5)]
    data_dir = tables_of(
        extract_records=make_extract_rows(make_record()), claims=claims
    )
    main(["run", data_dir, "matched_bill_totals", "--employer-id", "5"])
    assert "|B1         |222 " in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        ["import", "--batch-id", "-18", "--replace"],
        ["merge-resent"],
        ["remove-repeated-lines"],
        ["link-providers"],
        ["export-unmatched"],
        ["compact", "bills"],
    ],
    ids=lambda command: command[0],
)
def test_write_command_creates_single_commit(spark, awkward_dir, command):
    warehouse = Warehouse.copy_of(spark, awkward_dir)
    main([command[0], warehouse.root, *command[1:]])
    assert warehouse.snapshot().version == 2


def test_landed_files_get_new_record_ids(spark, root, file, tmp_path):
    for _ in range(2):
        main(["land", str(tmp_path / "landing"), file])
    main(["stream", root, str(tmp_path / "landing"), "details"])
    assert values(Warehouse(spark, root).table("streamed_details"), "record_id") == [
        1,
        2,
        3,
        4,
    ]


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert (
        "orphan_audit: Every broken foreign key" in help_text
        and ": None" not in help_text
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["reconcile_totals", "batch=-7"], "batch_id"),
        (["orphan_audit", "--employer-id", "5"], "takes no source code"),
        (["rescale_units", "batch_ids=-7,x"], "divisor"),
        (
            ["provider_lookup_by_tax_id", "tax_id=100000001"],
            "no table named provider_stage",
        ),
    ],
)
def test_invalid_usage_exits_with_error_message(spark, tmp_path, arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(["run", str(tmp_path), *arguments])
