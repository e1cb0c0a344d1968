"""The arguments of each subcommand."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import SparkSession

from quayside.cli import commands
from quayside.sources.objects import DEFAULT_BUCKET, DEFAULT_KEY, ObjectStore
from quayside.sources.staging import FORMAT_OPTIONS, PEOPLE_SCHEMA
from quayside.streaming.people import PEOPLE_TABLE
from quayside.streaming.run import StreamRun
from quayside.warehouse.catalog import FILE_FORMATS


def _add_stage_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("bucket", nargs="?", default=DEFAULT_BUCKET)
    parser.add_argument("key", nargs="?", default=DEFAULT_KEY)
    parser.add_argument(
        "--store",
        default=ObjectStore.root,
        help="where the buckets are (default: %(default)s)",
    )
    parser.add_argument("--staging", required=True, help="the folder to replace")
    parser.add_argument("--format", choices=FORMAT_OPTIONS, default="csv")
    parser.add_argument(
        "--append", action="store_true", help="keep the files staged earlier"
    )


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its position"
    )
    parser.add_argument(
        "--interval",
        type=int,
        default=StreamRun.interval_seconds,
        help="seconds between batches",
    )
    parser.add_argument(
        "--drain", action="store_true", help="load what is staged now, then end"
    )


def _add_stream_arguments(parser: ArgumentParser) -> None:
    _add_run_arguments(parser)
    parser.add_argument("kind", choices=commands.STREAM_KINDS)
    parser.add_argument(
        "--requests",
        help="for erased-alerts: the folder of Parquet erase requests to watch",
    )


def _add_etl_arguments(parser: ArgumentParser) -> None:
    _add_run_arguments(parser)
    parser.add_argument("--staging", required=True, help="the folder to watch")
    parser.add_argument("--table", default=PEOPLE_TABLE)
    parser.add_argument(
        "--table-format",
        help="for a new table: parquet (default), orc, versioned or iceberg",
    )
    parser.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="csv",
        help="the format of the staged files",
    )
    parser.add_argument(
        "--schema",
        default=PEOPLE_SCHEMA,
        help="of the staged files (default: %(default)s)",
    )
    parser.add_argument(
        "--check-header",
        action="store_true",
        help="fail on a header that differs from the schema",
    )
    parser.add_argument(
        "--max-files", type=int, help="the most files that one batch takes"
    )
    variant = parser.add_mutually_exclusive_group()
    variant.add_argument(
        "--keep-years",
        action="store_true",
        help="also store the numeric age, in age_years",
    )
    variant.add_argument(
        "--rebuild",
        action="store_true",
        help="drop the table and load all staged files again",
    )
    variant.add_argument(
        "--quarantine",
        metavar="TABLE",
        help="keep faulty lines there (implies versioned)",
    )
    variant.add_argument(
        "--progress",
        action="store_true",
        help="print rows, backlog and delay of every batch",
    )


def _add_archive_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--staging", help="a folder of staged CSV files")
    parser.add_argument("--text", help="a folder of text files")
    parser.add_argument(
        "--object",
        nargs=2,
        action="append",
        metavar=("BUCKET", "KEY"),
        help="may be repeated",
    )
    parser.add_argument(
        "--store",
        default=ObjectStore.root,
        help="where the buckets are (default: %(default)s)",
    )


def _add_result_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )


def _add_sql_arguments(parser: ArgumentParser) -> None:
    _add_result_arguments(parser)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("text", nargs="?", help="statements, separated by semicolons")
    source.add_argument("--file", help="a script to run instead")
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="fills :NAME",
    )
    parser.add_argument(
        "--iceberg-catalog",
        metavar="NAME",
        help="find the warehouse's Iceberg tables under this name",
    )


def _add_plan_arguments(parser: ArgumentParser) -> None:
    _add_result_arguments(parser)
    plans = commands.plans()
    parser.add_argument(
        "name", choices=plans, metavar="name", help="one of the plans below"
    )
    parser.add_argument("archive", help="the folder that holds the archive's tables")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:27}{plan.__doc__.splitlines()[0]}" for name, plan in plans.items()
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="quayside", description="Land raw CSV and text files in queryable tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[SparkSession, Namespace], None], *arguments: str
    ) -> ArgumentParser:
        """A subcommand named after its job, with its required arguments."""
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arguments:
            subparser.add_argument(
                name, **({"required": True} if name.startswith("--") else {})
            )
        return subparser

    def table_command(
        job: Callable[[SparkSession, Namespace], None], *arguments: str
    ) -> ArgumentParser:
        return command(job, "table", *arguments, "--warehouse")

    _add_stage_arguments(command(commands.stage))
    _add_etl_arguments(command(commands.people_etl, "--warehouse"))
    _add_stream_arguments(command(commands.stream, "--input", "--table", "--warehouse"))
    _add_sql_arguments(command(commands.sql, "--warehouse"))
    _add_result_arguments(table_command(commands.bursts))
    command(commands.word_count, "input", "output")
    command(commands.merge_counts, "--output", "--rejects").add_argument(
        "runs", nargs="+"
    )

    table_command(commands.register, "folder").add_argument(
        "--format", choices=FILE_FORMATS, default="parquet"
    )
    table_command(commands.export, "bucket").add_argument(
        "--store", default=ObjectStore.root
    )
    table_command(commands.update_counts, "input", "--delivery")
    upserting = table_command(commands.upsert, "input")
    upserting.add_argument(
        "--summary",
        metavar="TABLE",
        help="also refresh this head count by band and gender",
    )
    table_command(commands.history, "input")
    table_command(commands.backfill, "input")
    table_command(commands.erase, "input")
    table_command(commands.dedupe).add_argument(
        "--count-copies", action="store_true", help="add n_copies"
    )
    table_command(commands.compact).add_argument("--target-mb", type=int, default=128)
    table_command(commands.make_versioned, "new_table")
    table_command(commands.versions).add_argument("--last", type=int, default=20)
    table_command(commands.roll_back).add_argument("version", type=int)
    table_command(commands.drop)

    _add_archive_arguments(command(commands.archive, "archive"))
    _add_plan_arguments(command(commands.plan))
    return parser
