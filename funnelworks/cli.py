"""Command-line interface with one subcommand per job and one option per job parameter."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from funnelworks.jobs import Job, all_jobs
from funnelworks.plans.model import Model
from funnelworks.plans.refresh import register_warehouse
from funnelworks.plans.releases import ReleaseManager
from funnelworks.session import get_or_create_session
from funnelworks.settings import REPORTING_PERIOD, DEFAULT_DEAL_VALUE, DealValue, Period
from funnelworks.sources.csv_exports import load_export
from funnelworks.sources.schemas import RAW_SCHEMAS
from funnelworks.sources.store import Store

_PERIOD_OPTION = {"type": Period.parse, "metavar": "START..END"}

# Maps a job parameter's type annotation to its argparse settings.
_OPTIONS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Period: _PERIOD_OPTION,
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[Period]: {**_PERIOD_OPTION, "nargs": "+"},
    Sequence[datetime]: {
        "type": datetime.fromisoformat,
        "nargs": "*",
        "metavar": "TIME",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or export its result, and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelworks").setLevel(logging.INFO)
    spark = get_or_create_session(f"funnelworks {options.command}")
    result = options.run(spark, options)
    if options.export:
        result.write.parquet(options.export)
    else:
        result.show(options.show, truncate=False)
    return 1 if options.fail_if_any and not result.isEmpty() else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="funnelworks", description="Sales-funnel reporting on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    model = _build_model_parser()
    output = _build_output_parser()

    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            parents=[model, output],
        )
        for parameter in _get_job_parameters(job):
            required = parameter.default is parameter.empty
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=parameter.default,
                help=None if required else "default: %(default)s",
                **_OPTIONS_BY_TYPE[parameter.annotation],
            )
        command.set_defaults(run=partial(_run_job, job))

    sql = commands.add_parser(
        "sql", help="Query the warehouse by name.", parents=[model, output]
    )
    sql.add_argument("query")
    sql.add_argument("--period", default=REPORTING_PERIOD, **_PERIOD_OPTION)
    sql.set_defaults(run=_run_sql)

    load = commands.add_parser(
        "load_csv", help="Load a CSV export as it is.", parents=[output]
    )
    load.add_argument("table", choices=RAW_SCHEMAS)
    load.add_argument("folder", help="folder of the export's CSV files")
    load.add_argument(
        "--target", required=True, help="source folder to load the table into"
    )
    load.add_argument(
        "--crlf", action="store_true", help="records end in CR LF, not in LF"
    )
    load.set_defaults(run=_run_load)
    return parser


def _build_model_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument_group("input").add_argument
    add(
        "--source", required=True, help="folder of the raw tables, or catalog:NAMESPACE"
    )
    add(
        "--warehouse",
        help="folder of a built warehouse, to read instead of staging again",
    )
    add(
        "--rule-table",
        action="store_true",
        help="group texts by the source's keyword_rules",
    )
    add(
        "--fee",
        type=float,
        default=DEFAULT_DEAL_VALUE.fee,
        help="a customer's monthly fee",
    )
    add(
        "--take-rate",
        type=float,
        default=DEFAULT_DEAL_VALUE.take_rate,
        help="share of their sales",
    )
    add(
        "--lifetime",
        type=int,
        default=DEFAULT_DEAL_VALUE.months,
        help="months that they stay",
    )
    return parser


def _build_output_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument_group("result").add_argument
    add(
        "--export",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    add("--show", type=int, default=50, metavar="ROWS", help="rows to print otherwise")
    add(
        "--fail-if-any",
        action="store_true",
        help="exit with status 1 if the result has rows",
    )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job parameters not covered by the shared input options."""
    parameters = inspect.signature(job).parameters
    return [
        p for name, p in parameters.items() if name not in ("spark", "source", "value")
    ]


def _build_model(spark: SparkSession, options: Namespace) -> Model:
    path = options.warehouse
    model = Model(
        spark,
        options.source,
        warehouse=(
            (ReleaseManager(spark, path).live() or Store(spark, path)) if path else None
        ),
        value=DealValue(options.fee, options.take_rate, options.lifetime),
    )
    return model.with_rule_table() if options.rule_table else model


def _run_job(job: Job, spark: SparkSession, options: Namespace) -> DataFrame:
    job_kwargs = {p.name: getattr(options, p.name) for p in _get_job_parameters(job)}
    return job(spark, _build_model(spark, options), **job_kwargs)


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    register_warehouse(_build_model(spark, options), options.period)
    return spark.sql(options.query)


def _run_load(spark: SparkSession, options: Namespace) -> DataFrame:
    line_sep = "\r\n" if options.crlf else "\n"
    return load_export(spark, options.folder, options.table, options.target, line_sep)
