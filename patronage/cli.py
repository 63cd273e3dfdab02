"""Command-line interface. Run ``python -m patronage``, or pass this package's ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from patronage.catalog import discover_queries, discover_stream_jobs
from patronage.jobs.load import append_rows, create_tables
from patronage.operators.activity import register_views, unify_activity
from patronage.session import build_session
from patronage.sources.schemas import LOADABLE
from patronage.sources.store import Store
from patronage.sources.tables import read_tables
from patronage.streaming.runner import follow

# Maps query parameter annotations to argparse settings. Other types are only available through the Python API.
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "date": {"type": date.fromisoformat},
    "date | None": {"type": date.fromisoformat},
    "Sequence[int]": {"type": int, "nargs": "+"},
}


def _add_query_command(
    subparsers: argparse.Action, name: str, query: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(query)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.add_argument(
        "--input", dest="data_dir", required=True, help="folder of the input tables"
    )
    arg_names = ["data_dir"]
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        if parameter.name == "output_dir":
            parser.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                help="folder of the written tables",
            )
        elif argparse_kwargs := _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation):
            option = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **argparse_kwargs,
            )
        else:
            continue
        arg_names.append(parameter.name)

    def run(args: argparse.Namespace) -> None:
        _export_or_show(
            query(build_session(), **{key: getattr(args, key) for key in arg_names}),
            args,
        )

    _add_output_options(parser)
    parser.set_defaults(run=run)


def _add_follow_command(subparsers: argparse.Action) -> None:
    parser = subparsers.add_parser(
        "follow", help="Keep a table current from the files that arrive in a folder."
    )
    parser.add_argument("table", choices=discover_stream_jobs())
    parser.add_argument(
        "--input", required=True, help="folder of the tables that stand still"
    )
    parser.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of new files per table",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder of the written tables and the saved progress",
    )
    parser.add_argument(
        "--every", help='such as "5 minutes"; without it, stop once all files are read'
    )

    def run(args: argparse.Namespace) -> None:
        spark = build_session()
        job = discover_stream_jobs()[args.table](
            Store(spark, args.output), read_tables(spark, args.input)
        )
        follow(job, args.landing, args.every)

    parser.set_defaults(run=run)


def _add_read_command(subparsers: argparse.Action) -> None:
    parser = subparsers.add_parser(
        "read", help="Show or export a table that a job has written."
    )
    parser.add_argument("table")
    parser.add_argument("--output", required=True, help="folder that the job wrote to")

    def run(args: argparse.Namespace) -> None:
        store = Store(build_session(), args.output)
        if args.table not in store:
            parser.error(
                f"{args.output} has no table {args.table}; it has: {', '.join(store) or 'none'}"
            )
        _export_or_show(store.read(args.table), args)

    _add_output_options(parser)
    parser.set_defaults(run=run)


def _add_append_command(subparsers: argparse.Action) -> None:
    table_specs = {table.name: table for table in LOADABLE}
    parser = subparsers.add_parser(
        "append",
        help="Append typed rows to a loaded table, or none if a constraint fails.",
    )
    parser.add_argument("table", choices=table_specs)
    parser.add_argument(
        "--from",
        dest="source",
        required=True,
        help="Parquet file or folder of the new rows",
    )
    parser.add_argument("--output", required=True, help="folder of the loaded tables")
    parser.add_argument(
        "--input",
        help="folder from which to copy the tables that the output does not have yet",
    )

    def run(args: argparse.Namespace) -> None:
        spark = build_session()
        store = Store(spark, args.output)
        if args.input:
            create_tables(store, read_tables(spark, args.input))
        append_rows(store, table_specs[args.table], spark.read.parquet(args.source))

    parser.set_defaults(run=run)


def _add_unused_command(subparsers: argparse.Action) -> None:
    parser = subparsers.add_parser(
        "unused", help="List the table folders that the latest commit does not use."
    )
    parser.add_argument("--output", required=True, help="folder that jobs wrote to")
    parser.set_defaults(
        run=lambda args: print(
            *Store(build_session(), args.output).unused_folders(), sep="\n"
        )
    )


def _add_sql_command(subparsers: argparse.Action) -> None:
    parser = subparsers.add_parser(
        "sql", help="Run Spark SQL over the six tables, the activity views and results."
    )
    parser.add_argument("statement")
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="folder that a job wrote to, whose tables become views as well"
    )

    def run(args: argparse.Namespace) -> None:
        spark = build_session()
        tables = read_tables(spark, args.input)
        store = Store(spark, args.output)
        register_views(unify_activity(tables))
        views = {name: store.read(name) for name in store} | {
            table.name: tables[table] for table in LOADABLE
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        _export_or_show(spark.sql(args.statement), args)

    _add_output_options(parser)
    parser.set_defaults(run=run)


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--export",
        metavar="PATH",
        help="write the whole result to a new Parquet folder",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to show without --export (default: 20)",
    )


def _export_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.export:
        df.write.parquet(args.export)
    else:
        df.show(args.rows, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="patronage", description="Customer analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    _add_append_command(subparsers)
    _add_follow_command(subparsers)
    _add_read_command(subparsers)
    _add_sql_command(subparsers)
    _add_unused_command(subparsers)
    for name, query in discover_queries().items():
        _add_query_command(subparsers, name, query)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    args.run(args)
