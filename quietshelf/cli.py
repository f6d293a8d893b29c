"""Command-line interface: ``python -m quietshelf``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from quietshelf import plans
from quietshelf.errors import QuietshelfError
from quietshelf.jobs.publish import run_sql
from quietshelf.jobs.stages import STAGES, run_stages, build_stages
from quietshelf.jobs.workspace import Workspace
from quietshelf.rules import GEM_RULE, GemRule
from quietshelf.session import build_session
from quietshelf.sources.sinks import write_csv, write_parquet
from quietshelf.storage import filesystem

log = logging.getLogger(__name__)

_WRITERS = {"parquet": write_parquet, "csv": write_csv}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``quietshelf.plans``, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
        if not module_info.ispkg
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_threshold_overrides(args: argparse.Namespace) -> dict[str, float]:
    values = {field.name: getattr(args, field.name) for field in fields(GemRule)}
    return {name: value for name, value in values.items() if value is not None}


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stages = build_stages(replace(GEM_RULE, **_get_threshold_overrides(args)))
    options = {"only": args.stage, "resume": args.resume, "stages": stages}
    return run_stages(spark, args.input, args.output, **options)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = available_queries()[args.name]
    options = {}
    query_params = inspect.signature(query).parameters
    if args.output is not None:
        if "output_dir" not in query_params:
            raise QuietshelfError(
                f"'{args.name}' stores nothing itself; use --save for its result"
            )
        options["output_dir"] = args.output
    if thresholds := _get_threshold_overrides(args):
        if "rule" not in query_params:
            raise QuietshelfError(f"'{args.name}' takes no thresholds for hidden gems")
        options["rule"] = replace(query_params["rule"].default, **thresholds)
    return query(spark, args.input, **options)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_sql(Workspace(spark, args.output), args.text)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--save", metavar="PATH", help="write the result to this new folder"
    )
    shared.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="format for --save"
    )
    shared.add_argument(
        "--rows", type=int, default=20, help="rows to show on the screen"
    )
    shared.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )

    parser = argparse.ArgumentParser(
        prog="quietshelf", description="Find overlooked books."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser(
        "run", parents=[shared], help="run the stages, sources to dashboard"
    )
    run.add_argument("input", help="folder of source tables or delivered files")
    run.add_argument("output", help="folder for all outputs")
    stages = ", ".join(f"{stage.number} {stage.name}" for stage in STAGES)
    run.add_argument(
        "--stage", type=int, choices=[s.number for s in STAGES], help=f"only {stages}"
    )
    run.add_argument(
        "--resume", action="store_true", help="keep what an earlier run finished"
    )
    run.set_defaults(action=_run)

    query = commands.add_parser("query", parents=[shared], help="run one query")
    query.add_argument(
        "name", choices=available_queries(), metavar="name", help="see 'list'"
    )
    query.add_argument("input", help="folder of source tables or delivered files")
    query.add_argument(
        "output", nargs="?", help="folder for what the query stores, if it does"
    )
    query.set_defaults(action=_query)

    for command in (run, query):
        thresholds = command.add_argument_group("thresholds for hidden gems")
        for field in fields(GemRule):
            flag = f"--{field.name.replace('_', '-')}"
            thresholds.add_argument(
                flag, type=field.type, help=f"standard: {field.default}"
            )

    sql = commands.add_parser(
        "sql", parents=[shared], help="query the tables of a finished run"
    )
    sql.add_argument("output", help="output folder of the run")
    sql.add_argument("text", help="SQL over the published tables and master")
    sql.set_defaults(action=_sql)

    commands.add_parser("list", help="list the queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        queries = sorted(available_queries().items())
        print(
            "\n".join(f"{name:28} {inspect.getdoc(query)}" for name, query in queries)
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quietshelf").setLevel(logging.INFO)
    try:
        spark = build_session(dict(args.conf))
        if args.save and filesystem.exists(spark, args.save):
            raise QuietshelfError(
                f"{args.save} exists already; choose a new path for --save"
            )
        result = args.action(spark, args)
    except QuietshelfError as error:
        log.error("%s%s", error, f": {error.__cause__}" if error.__cause__ else "")
        return 1
    if args.save:
        log.info(
            "saved %d rows to %s", _WRITERS[args.format](result, args.save), args.save
        )
    else:
        result.show(args.rows, truncate=60)
    return 0
