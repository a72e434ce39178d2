"""Command-line interface. Run with ``python -m deedbook <command>`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from deedbook.jobs import JOBS
from deedbook.operators.constraints import violation_counts
from deedbook.operators.summaries import row_counts
from deedbook.plans.directory import load_school_directory
from deedbook.plans.load import create_warehouse, load_feed
from deedbook.plans.lookups import LOOKUPS, upsert_code
from deedbook.plans.maintenance import delete_rows
from deedbook.plans.preview import preview_load_changes
from deedbook.plans.staging import REJECTED_LINES
from deedbook.plans.totals import control_totals
from deedbook.reports.publish import publish_reports
from deedbook.schema.warehouse import WAREHOUSE
from deedbook.session import build_session
from deedbook.sources.feed_csv import write_feed_csv
from deedbook.sources.store import TableStore
from deedbook.sources.warehouse import Warehouse
from deedbook.streaming.jobs import STREAMS, start_stream

_CHOICES = {"job": JOBS, "lookup": LOOKUPS, "stream": STREAMS, "table": WAREHOUSE}


def _run_create(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return control_totals(
        create_warehouse(
            spark, args.warehouse, args.history, partial_history=args.partial
        )
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = load_feed(
        spark,
        args.feed,
        args.warehouse,
        reset=args.reset,
        strict=args.strict,
        load_id=args.load_id,
    )
    return control_totals(warehouse)


def _run_preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return preview_load_changes(spark, args.feed, args.warehouse)


def _run_set_code(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse.open(spark, args.warehouse)
    upsert_code(
        warehouse,
        args.lookup,
        args.code,
        **dict(pair.split("=", 1) for pair in args.values),
    )
    return warehouse[args.lookup]


def _run_load_schools(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return load_school_directory(Warehouse.open(spark, args.warehouse), args.source)


def _run_rejects(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    rejected_df = Warehouse.open(spark, args.warehouse)[REJECTED_LINES]
    if args.export:
        write_feed_csv(rejected_df, args.export)
    return (
        rejected_df.groupBy("delivered_on", "reason")
        .count()
        .orderBy("delivered_on", "reason")
    )


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return violation_counts(
        WAREHOUSE, Warehouse.open(spark, args.warehouse), list(WAREHOUSE)
    )


def _run_delete(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    deletion = delete_rows(
        Warehouse.open(spark, args.warehouse), args.table, args.where
    )
    return deletion.requests.groupBy("deleted").count()


def _views(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = TableStore.open(spark, args.store)
    store.create_views(args.database)
    return row_counts(store)


def _run_expired(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    folders = TableStore.open(spark, args.store).expired_folders(args.keep)
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return publish_reports(spark, args.source, args.target).orderBy("report_no")


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    if not args.target:
        return job(spark, args.source)
    if "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.job} writes no tables; use --output to keep its result"
        )
    return job(spark, args.source, target=args.target)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    start_stream(
        spark,
        args.stream,
        args.incoming,
        args.target,
        fixed=args.books,
        every=args.every,
    ).awaitTermination()
    return row_counts(TableStore.open(spark, args.target))


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    Warehouse.open(spark, args.warehouse).create_temp_views()
    return spark.sql(args.statement)


def _format_job_summaries(jobs: Mapping[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deedbook",
        description="Load, check and report on a brokerage's warehouse.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(action=handler)
        for positional in positionals:
            subparser.add_argument(
                positional, choices=_CHOICES.get(positional), metavar=positional
            )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="how many rows to show (default: %(default)s)",
        )
        return subparser

    create_parser = add_command(
        "create", _run_create, "create the 25 tables", "warehouse"
    )
    create_parser.add_argument(
        "--history", help="a folder of flat books to move into them"
    )
    create_parser.add_argument(
        "--partial",
        action="store_true",
        help="take the books that the folder lacks as empty",
    )

    load_parser = add_command(
        "load", _run_load, "merge a feed into a warehouse", "feed", "warehouse"
    )
    load_parser.add_argument(
        "--reset",
        action="store_true",
        help="first empty all tables and restart their ids",
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="refuse a whole delivery for one bad line"
    )
    load_parser.add_argument(
        "--load-id",
        help="repeat it after a failure to skip the stages already committed",
    )

    add_command(
        "preview",
        _run_preview,
        "list the stored values that a load would overwrite",
        "feed",
        "warehouse",
    )

    code_parser = add_command(
        "code",
        _run_set_code,
        "add a code to a lookup table or change it",
        "warehouse",
        "lookup",
        "code",
    )
    code_parser.add_argument("values", nargs="*", metavar="column=value")

    add_command(
        "schools",
        _run_load_schools,
        "load the school directory with its current ratings",
        "source",
        "warehouse",
    )

    rejects_parser = add_command(
        "rejects", _run_rejects, "count the quarantined lines", "warehouse"
    )
    rejects_parser.add_argument(
        "--export",
        help="also write them to this new folder as CSV, to be fixed and sent again",
    )

    add_command(
        "audit",
        _run_audit,
        "count violations of every declared constraint",
        "warehouse",
    )

    delete_parser = add_command(
        "delete",
        _run_delete,
        "delete rows, following the delete rules",
        "warehouse",
        "table",
    )
    delete_parser.add_argument(
        "--where", required=True, help="a SQL condition on the table's columns"
    )

    add_command(
        "views",
        _views,
        "point catalog views at a store's current tables",
        "store",
        "database",
    )

    expired_parser = add_command(
        "expired", _run_expired, "list the folders that only old versions need", "store"
    )
    expired_parser.add_argument(
        "--keep",
        type=int,
        default=10,
        help="how many versions to keep (default: %(default)s)",
    )

    add_command(
        "publish",
        _run_publish,
        "write all ten reports for dashboards",
        "source",
        "target",
    )

    run_parser = add_command(
        "run",
        _run,
        "run one job on a warehouse, a folder of books or a feed",
        "job",
        "source",
    )
    run_parser.add_argument("--target", help="where a job that writes tables puts them")
    run_parser.epilog = _format_job_summaries(JOBS)

    stream_parser = add_command(
        "stream",
        _stream,
        "keep a table current as Parquet files arrive",
        "stream",
        "incoming",
        "target",
    )
    stream_parser.add_argument(
        "--books",
        help="the warehouse or books with the deals, agents, open houses, codes and rates",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running, and look for files at this interval, such as '1 minute'",
    )
    stream_parser.epilog = _format_job_summaries(
        {name: entry.job for name, entry in STREAMS.items()}
    )

    add_command(
        "sql",
        _run_sql,
        "query the warehouse's tables by name",
        "warehouse",
        "statement",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("deedbook").setLevel(logging.INFO)
    result_df = args.action(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)
