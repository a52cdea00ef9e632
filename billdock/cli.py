"""Command-line interface: `python -m billdock COMMAND ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from billdock.catalog import named_queries
from billdock.extract.records import accepted_records
from billdock.operators.numbering import next_id_above
from billdock.plans import batches, claims, corrections, division, importing, staging
from billdock.session import build_session
from billdock.settings import ClaimScope, ImportSettings
from billdock.sources.extract_files import UnreadableFilesError, read_extract_files
from billdock.sources.warehouse import (
    ConcurrentWriteError,
    NoSuchTableError,
    Transaction,
    Warehouse,
    open_folder,
)
from billdock.streaming import bills, ingest, landing, monitors

logger = logging.getLogger("billdock")

Handler = Callable[[SparkSession, argparse.Namespace], None]

# Errors with self-explanatory messages, reported without a traceback.
USER_FACING_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    FileExistsError,
    NoSuchTableError,
    UnreadableFilesError,
    importing.BatchInUseError,
    staging.ControlTotalError,
)

STREAMS = {
    "bills": ingest.import_bills,
    "details": lambda records, warehouse, settings: ingest.ingest_details(
        records, warehouse
    ),
    "headers": lambda records, warehouse, settings: ingest.match_new_headers(
        records, warehouse, settings.scope
    ),
    "totals": lambda records, warehouse, settings: bills.track_totals(
        records, warehouse
    ),
    "deliveries": lambda records, warehouse, settings: bills.track_deliveries(
        records, warehouse
    ),
    "providers": lambda records, warehouse, settings: monitors.track_new_providers(
        records, warehouse
    ),
    "intake": lambda records, warehouse, settings: monitors.track_intake(
        records, warehouse, settings.scope
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.handler(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except USER_FACING_ERRORS as error:
        raise SystemExit(f"billdock: {error}") from error


def _init(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse from existing tables without copying them."""
    snapshot = Warehouse.copy_of(spark, args.data_dir, args.warehouse).snapshot()
    logger.info("%s starts with %s.", snapshot.root, ", ".join(snapshot.table_names))


def _ingest(txn: Transaction, args: argparse.Namespace) -> None:
    """Load extract files into the raw table, overwriting the previous extract."""
    logger.info(
        "Read %d records.", staging.ingest_files(txn, args.files, args.encoding).count()
    )


def _import(txn: Transaction, args: argparse.Namespace) -> None:
    """Import the raw table or the given extract files as one batch."""
    raw_df = (
        read_extract_files(txn.spark, args.files, encoding=args.encoding)
        if args.files
        else _read_raw_records(txn)
    )
    if args.replace:
        batches.purge_batch(txn, args.batch_id)
    result = importing.import_batch(
        txn,
        raw_df,
        _build_import_settings(txn.spark, args),
        partial(logger.info, "Finished %s."),
    )
    if result.repeated:
        logger.info(
            "This extract is batch %d already. Nothing has changed since this first run:",
            args.batch_id,
        )
    result.summary().show(vertical=True)


def _release(txn: Transaction, args: argparse.Namespace) -> None:
    """Load bills from an earlier batch's archive that were held because no claim matched."""
    importing.release_held_bills(
        txn, args.held_batch_id, _build_import_settings(txn.spark, args)
    ).groupBy("outcome").count().show()


def _divide(txn: Transaction, args: argparse.Namespace) -> None:
    """Partition the bill tables by batch so that corrections and purges read only the affected batches."""
    division.partition_by_batch(txn)


def _purge(txn: Transaction, args: argparse.Namespace) -> None:
    """Delete a batch and its bills, lines, notes and extension rows."""
    batches.purge_batch(txn, args.batch_id)


def _rescale_units(txn: Transaction, args: argparse.Namespace) -> None:
    """Divide the line units in the given batches by a divisor."""
    corrections.rescale_units(txn, args.batch_ids, args.divisor)


def _remove_repeated_lines(txn: Transaction, args: argparse.Namespace) -> None:
    """Remove duplicate lines created by loads that ran twice."""
    logger.info("%d lines had copies.", corrections.remove_repeated_lines(txn).count())


def _link_providers(txn: Transaction, args: argparse.Namespace) -> None:
    """Link bills that have no provider to the matching published provider."""
    logger.info(
        "Linked %d bills.",
        corrections.link_providers(txn).filter("n_candidates > 0").count(),
    )


def _merge_resent(txn: Transaction, args: argparse.Namespace) -> None:
    """Merge lines from the raw table into existing bills."""
    logger.info(
        "Merged %d bills.",
        corrections.merge_resent_lines(
            txn, accepted_records(_read_raw_records(txn))
        ).count(),
    )


def _export_unmatched(txn: Transaction, args: argparse.Namespace) -> None:
    """Export raw records with no matching claim as a new extract and print its directory."""
    print(
        claims.export_unmatched_records(
            txn, _read_raw_records(txn), _build_claim_scope(args)
        )
    )


def _compact(txn: Transaction, args: argparse.Namespace) -> None:
    """Compact the small directories that streaming appends create in a table."""
    txn.compact(args.table)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add extract files to a landing directory as one delivery."""
    first_id = next_id_above(
        landing.read_landing_table(spark, args.landing), "record_id"
    )
    write_delivery = partial(landing.land, landing=args.landing)
    read_extract_files(
        spark,
        args.files,
        encoding=args.encoding,
        first_id=first_id,
        store=write_delivery,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a landing directory until it catches up, or indefinitely with --every."""
    records = landing.read_landing_stream(spark, args.landing, args.max_bytes)
    writer = STREAMS[args.job](
        records, Warehouse(spark, args.warehouse), _build_import_settings(spark, args)
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query against a warehouse or table directory without modifying it."""
    query = named_queries()[args.query]
    site_config = {
        "scope": _build_claim_scope(args),
        "settings": ImportSettings(scope=_build_claim_scope(args)),
    }
    site_kwargs = {
        name: value
        for name, value in site_config.items()
        if name in inspect.signature(query).parameters
    }
    if not site_kwargs and _build_claim_scope(args) != ClaimScope():
        raise SystemExit(f"billdock: {args.query} takes no source code or employer")
    _output_result(
        query(
            spark,
            args.data_dir,
            **site_kwargs,
            **_parse_query_parameters(query, args.parameters),
        ),
        args,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL against the tables in a warehouse or directory."""
    open_folder(spark, args.data_dir).register_views()
    _output_result(spark.sql(args.statement), args)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the directories not referenced by the latest warehouse snapshot."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def _read_raw_records(txn: Transaction) -> DataFrame:
    return txn.table("extract_records")


def _build_claim_scope(args: argparse.Namespace) -> ClaimScope:
    return ClaimScope(args.source_code, args.employer_id)


def _build_import_settings(
    spark: SparkSession, args: argparse.Namespace
) -> ImportSettings:
    return ImportSettings(
        args.batch_id,
        _build_claim_scope(args),
        args.client_id,
        args.description,
        implied_decimals=args.implied_decimals,
        account_prefix=args.account_prefix,
        first_suffixes=(
            spark.read.parquet(args.first_suffixes) if args.first_suffixes else None
        ),
    )


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _parse_query_parameters(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse NAME=VALUE arguments, converting each value to the type of the parameter's default."""
    parsers = {str: str, int: int, tuple: lambda text: tuple(map(int, text.split(",")))}
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    supported_params = {
        name: default for name, default in defaults.items() if type(default) in parsers
    }
    try:
        raw_values = dict(assignment.split("=", 1) for assignment in assignments)
        return {
            name: parsers[type(supported_params[name])](text)
            for name, text in raw_values.items()
        }
    except (KeyError, ValueError):
        raise SystemExit(
            f"billdock: the parameters of {query.__name__} and their defaults are {supported_params}"
        ) from None


def _with_transaction(
    operation: Callable[[Transaction, argparse.Namespace], None],
) -> Handler:
    def handler(spark: SparkSession, args: argparse.Namespace) -> None:
        with Warehouse(spark, args.warehouse).transaction() as txn:
            operation(txn, args)
        logger.info("Committed.")

    handler.__doc__ = operation.__doc__
    return handler


def _build_parser() -> argparse.ArgumentParser:
    encoding, scope, batch, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    encoding.add_argument(
        "--encoding", default="UTF-8", choices=["UTF-8", "ISO-8859-1"]
    )
    scope.add_argument(
        "--source-code",
        default=ClaimScope.source_code,
        help="match only this system's claims",
    )
    scope.add_argument(
        "--employer-id",
        default=ClaimScope.employer_id,
        type=int,
        help="and only this employer's",
    )
    batch.add_argument(
        "--client-id",
        default=ImportSettings.client_id,
        type=int,
        help="the batch's client",
    )
    batch.add_argument(
        "--description",
        default=ImportSettings.description,
        help="the batch's description",
    )
    batch.add_argument(
        "--implied-decimals",
        default=0,
        type=int,
        choices=range(5),
        help="of amounts without a point",
    )
    batch.add_argument(
        "--account-prefix",
        default="",
        help="only accounts that begin so count as already loaded",
    )
    batch.add_argument(
        "--first-suffixes",
        help="Parquet rows of tax_id and next_suffix, for new providers",
    )
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", default=20, type=int, help="how many rows to show without --output"
    )

    parser = argparse.ArgumentParser(
        "billdock", description="Import and audit fixed-width medical bill extracts."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Handler, *positionals: str, **options: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **options
        )
        subparser.set_defaults(handler=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("init", _init, "warehouse", "data_dir")
    add_command(
        "ingest", _with_transaction(_ingest), "warehouse", "files", parents=[encoding]
    )

    import_parser = add_command(
        "import",
        _with_transaction(_import),
        "warehouse",
        parents=[encoding, scope, batch],
    )
    import_parser.add_argument("files", nargs="?")
    import_parser.add_argument("--batch-id", required=True, type=int)
    import_parser.add_argument(
        "--replace",
        action="store_true",
        help="purge the batch first, in the same commit",
    )

    release_parser = add_command(
        "release", _with_transaction(_release), "warehouse", parents=[scope, batch]
    )
    release_parser.add_argument("--held-batch-id", required=True, type=int)
    release_parser.add_argument("--batch-id", required=True, type=int)

    add_command("divide", _with_transaction(_divide), "warehouse")
    add_command("purge", _with_transaction(_purge), "warehouse").add_argument(
        "--batch-id", required=True, type=int
    )
    rescale_parser = add_command(
        "rescale-units", _with_transaction(_rescale_units), "warehouse"
    )
    rescale_parser.add_argument("--batch-ids", required=True, type=int, nargs="+")
    rescale_parser.add_argument("--divisor", required=True, type=int)
    add_command(
        "remove-repeated-lines", _with_transaction(_remove_repeated_lines), "warehouse"
    )
    add_command("link-providers", _with_transaction(_link_providers), "warehouse")
    add_command("merge-resent", _with_transaction(_merge_resent), "warehouse")
    add_command(
        "export-unmatched",
        _with_transaction(_export_unmatched),
        "warehouse",
        parents=[scope],
    )

    add_command("land", _land, "landing", "files", parents=[encoding])
    stream_parser = add_command(
        "stream", _stream, "warehouse", "landing", parents=[scope, batch]
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--batch-id",
        default=ImportSettings.batch_id,
        type=int,
        help="for the bills job",
    )
    stream_parser.add_argument(
        "--max-bytes",
        type=int,
        help="work off a backlog in micro-batches of about this size",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running, and look for deliveries this often, such as '10 minutes'",
    )

    queries = named_queries()
    query_help = "\n".join(
        f"  {name}: {inspect.getdoc(query)}" for name, query in queries.items()
    )
    help_options = {
        "epilog": f"queries:\n{query_help}",
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    run_parser = add_command(
        "run", _run, "data_dir", parents=[scope, output], **help_options
    )
    run_parser.add_argument("query", choices=queries, metavar="query")
    run_parser.add_argument(
        "parameters",
        nargs="*",
        metavar="NAME=VALUE",
        help="such as batch_id=-25 or batch_ids=-9,-10",
    )

    add_command("sql", _sql, "data_dir", "statement", parents=[output])
    add_command("compact", _with_transaction(_compact), "warehouse", "table")
    add_command("unused", _unused, "warehouse")
    return parser
