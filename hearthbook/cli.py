"""The command line: one subcommand per job. The exit status is 1 when a check, a load or every model call fails."""

import argparse
import importlib
import json
import logging
import pkgutil
import sys
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hearthbook.insights import chat
from hearthbook.insights.log import InsightLog
from hearthbook.insights.runs import InsightFailed, InsightRun
from hearthbook.marts import serving
from hearthbook.marts.warehouse import Warehouse
from hearthbook.plans import incremental, ingest, reload
from hearthbook.plans.nightly import run_nightly
from hearthbook.plans.refresh import refresh_marts
from hearthbook.quality.checks import run_checks
from hearthbook.quality.constraints import check_constraints
from hearthbook.quality.suites import SOURCE_CHECKS
from hearthbook.session import build_session
from hearthbook.sources.database import Database, mount_database
from hearthbook.sources.published import TableSet
from hearthbook.sources.schemas import CORE_TABLES, INSIGHT_TYPES
from hearthbook.sources.tables import (
    CombinedSources,
    MissingTableError,
    SchemaMismatchError,
    SourceFolder,
    Tables,
)
from hearthbook.streaming import (
    budget_alerts,
    service_metrics,
    trace_store,
    transactions,
)
from hearthbook.streaming.runner import read_file_stream

Options = argparse.Namespace
Problems = Sequence[object] | None

# Streaming jobs by name. Span streams all read the spans table; finance streams map to (input table, job).
SPAN_STREAMS = {
    "service-metrics": service_metrics.stream_service_metrics,
    "traces": trace_store.stream_trace_store,
}
FINANCE_STREAMS = {
    "feed": ("transaction_feed", transactions.stream_feed_upsert),
    "cashflow": ("bank_transactions", transactions.stream_monthly_cashflow),
    "budget-alerts": ("bank_transactions", budget_alerts.stream_budget_alerts),
}
# Single-user queries by name, each with the published marts to pass after the user dimension.
USER_QUERIES = {
    "summary": (serving.user_summary, ["monthly_cashflow", "net_worth_monthly"]),
    "cashflow": (serving.cashflow_series, ["monthly_cashflow"]),
    "spending": (serving.spending_breakdown, ["monthly_cashflow", "monthly_spending"]),
    "net-worth": (serving.net_worth_series, ["net_worth_monthly"]),
    "peers": (serving.latest_peer_comparison, ["peer_comparison"]),
}
_EXPECTED_ERRORS = (
    MissingTableError,
    SchemaMismatchError,
    serving.UnknownUserError,
    InsightFailed,
    chat.InvalidQuestion,
    chat.ModelFailed,
)
_NO_USABLE_REPLY = "the model gave no usable reply"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hearthbook").setLevel(logging.INFO)
    try:
        problems = options.job(spark or build_session(), options) or []
    except _EXPECTED_ERRORS as error:
        problems = [error]
    for problem in problems:
        print(f"failed: {problem}", file=sys.stderr)
    return 1 if problems else 0


def _load_taxonomy(spark: SparkSession, options: Options) -> Problems:
    """Load categories.csv and merchants.csv, both or neither."""
    result = reload.load_taxonomy(options.exports, TableSet(spark, options.target))
    error_counts = (
        result.records.dropna(subset="error").groupBy("entity", "error").count()
    )
    return [
        f"{error} in {count} {entity} records"
        for entity, error, count in error_counts.collect()
    ]


def _reload(spark: SparkSession, options: Options) -> Problems:
    """Replace the six operational tables from export files, all or none."""
    target = TableSet(spark, options.target)
    violations = reload.reload_sources(options.exports, target, datetime.now(UTC))
    reload.control_totals(target).show(truncate=False)
    return violations


def _check(spark: SparkSession, options: Options) -> Problems:
    """Run the declared checks and the database's constraints on the sources."""
    sources = _open_sources(spark, options)
    failed_constraints = [
        result
        for result in check_constraints(sources, CORE_TABLES)
        if result.violations
    ]
    return [*run_checks(sources, SOURCE_CHECKS).failed, *failed_constraints]


def _merge_feed(spark: SparkSession, options: Options) -> None:
    """Merge the transaction feed into a copy of the stored transactions."""
    sources = _open_sources(spark, options)
    target = TableSet(spark, options.target)
    ingest.merge_feed(
        target,
        sources["transaction_feed"],
        sources,
        initial=sources["bank_transactions"],
    )
    target.publish()
    print(json.dumps(target.row_counts()))


def _refresh(spark: SparkSession, options: Options) -> Problems:
    """Rebuild and check the whole warehouse."""
    warehouse = Warehouse(spark, options.target)
    if options.catalog is not None:
        warehouse.use_catalog(options.catalog).attach()
    insight_log = InsightLog(spark, options.log) if options.log else None
    result = refresh_marts(_open_sources(spark, options), warehouse, insight_log)
    result.to_frame(spark).show(truncate=False)
    return result.checks.failed


def _refresh_spending(spark: SparkSession, options: Options) -> None:
    """Apply the new deliveries in the sources' feed to the spending mart."""
    sources = _open_sources(spark, options)
    target = TableSet(spark, options.target)
    incremental.initialize_spending(target, sources)
    applied = incremental.apply_batch(target, sources, sources["transaction_feed"])
    print("applied" if applied else "nothing new")


def _generate_insights(spark: SparkSession, options: Options) -> Problems:
    """Write one insight for every user in the published context, or for one user."""
    run = InsightRun(InsightLog(spark, options.log), options.model, options.run_id)
    context = Warehouse(spark, options.warehouse)["user_context"]
    print(f"run {run.run_id}", flush=True)
    if options.user is not None:
        print(
            f"stored insight {run.write_for_user(context, options.user, options.type)}"
        )
        return None
    print(
        f"stored {run.write_for_all(context, options.type, options.installments)} insights"
    )
    run.outcomes().groupBy("status").count().show()
    run.usage().show()
    return [_NO_USABLE_REPLY] if run.failed_throughout() else None


def _answer_questions(spark: SparkSession, options: Options) -> None:
    """Answer a Parquet table of call_id, user_id and question from the published context."""
    context = Warehouse(spark, options.warehouse)["user_context"]
    _write_or_show(
        chat.answer_questions(
            spark.read.parquet(options.questions), context, options.model
        ),
        options,
    )


def _ask_question(spark: SparkSession, options: Options) -> None:
    """Answer one user's question from the published context."""
    context = Warehouse(spark, options.warehouse)["user_context"]
    print(
        chat.answer_question(context, options.user_id, options.question, options.model)
    )


def _run_nightly(spark: SparkSession, options: Options) -> Problems:
    """Merge the feed, rebuild the marts and write the monthly insights."""
    print(f"run {options.run_id}", flush=True)
    sources = _open_sources(spark, options)
    result = run_nightly(
        spark,
        sources,
        options.target,
        options.model,
        options.run_id,
        options.installments,
    )
    for stage in result.stages:
        print(json.dumps(stage._asdict()))
    return [
        *result.refresh.checks.failed,
        *[_NO_USABLE_REPLY] * (result.stages[-1].status == "failed"),
    ]


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Keep tables current from the Parquet files that arrive in a folder."""
    if options.stream in SPAN_STREAMS:
        spans = read_file_stream(spark, options.inbox, "spans")
        query = SPAN_STREAMS[options.stream](spans, options.target, options.every)
    else:
        table, job = FINANCE_STREAMS[options.stream]
        input_stream = read_file_stream(spark, options.inbox, table)
        query = job(
            input_stream, _open_sources(spark, options), options.target, options.every
        )
    query.awaitTermination()


def _show_user(spark: SparkSession, options: Options) -> None:
    """Print one user's figures from the published marts as JSON."""
    query, mart_names = USER_QUERIES[options.read]
    warehouse = Warehouse(spark, options.warehouse)
    row = query(
        warehouse["dim_user"],
        *[warehouse[name] for name in mart_names],
        options.user_id,
    ).first()
    print(json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False))


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run any query, such as analysis.duplicate_charges, on a folder of source tables."""
    _write_or_show(options.query(spark, options.folder), options)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"hearthbook.{package}.queries"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


def _open_sources(spark: SparkSession, options: Options) -> Tables:
    def open_source(location: str) -> Tables:
        if location.startswith("jdbc:"):
            jdbc_options = (
                json.loads(Path(options.jdbc_options).read_text())
                if options.jdbc_options
                else {}
            )
            table_names = dict(pair.split("=", 1) for pair in options.jdbc_table)
            return mount_database(
                spark,
                Database(
                    location,
                    jdbc_options,
                    options.jdbc_schema,
                    table_names,
                    options.connections,
                ),
            )
        table_set = TableSet(spark, location)
        return table_set if table_set.version else SourceFolder(spark, location)

    return CombinedSources(*map(open_source, options.source))


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=40)


_SOURCES = [
    "--source",
    "--jdbc-options",
    "--jdbc-schema",
    "--jdbc-table",
    "--connections",
]
# Maps each command to its job and arguments. A trailing "?" makes a required argument optional.
_COMMANDS = {
    "load-taxonomy": (_load_taxonomy, ["--exports", "--target"]),
    "reload": (_reload, ["--exports", "--target"]),
    "check": (_check, _SOURCES),
    "merge-feed": (_merge_feed, [*_SOURCES, "--target"]),
    "refresh": (_refresh, [*_SOURCES, "--target", "--log?", "--catalog"]),
    "refresh-spending": (_refresh_spending, [*_SOURCES, "--target"]),
    "insights": (
        _generate_insights,
        [
            "--warehouse",
            "--log",
            "--model",
            "--type",
            "--user",
            "--run-id",
            "--installments",
        ],
    ),
    "answer": (
        _answer_questions,
        ["--warehouse", "--questions", "--model", "--output"],
    ),
    "ask": (_ask_question, ["user_id", "question", "--warehouse", "--model"]),
    "nightly": (
        _run_nightly,
        [*_SOURCES, "--target", "--model", "--run-id", "--installments"],
    ),
    "stream": (_run_stream, ["stream", "--inbox", *_SOURCES, "--target", "--every"]),
    "user": (_show_user, ["user_id", "read", "--warehouse"]),
    "query": (_run_query, ["query", "folder", "--output"]),
}
_ARGUMENTS = {
    "--source": dict(
        action="append",
        default=[],
        help="a folder of <table>.parquet, a target of a load, or a JDBC URL; the first that has a table wins",
    ),
    "--jdbc-options": dict(
        help="a JSON file of options for the connection, such as user and password"
    ),
    "--jdbc-schema": dict(help="the database schema that holds the tables"),
    "--jdbc-table": dict(
        action="append",
        default=[],
        help="a table's own name, as in bank_transactions=transactions",
    ),
    "--connections": dict(
        type=int,
        default=Database.connections,
        help="how many read a database table side by side",
    ),
    "--catalog": dict(
        nargs="?",
        const="",
        metavar="PREFIX",
        help="from now on, register <prefix><layer>.<name>",
    ),
    "--exports": dict(required=True, help="a folder of <table>.csv files or folders"),
    "--target": dict(required=True, help="where to publish"),
    "--warehouse": dict(required=True, help="the target of a refresh"),
    "--log": dict(required=True, help="the insight log's location"),
    "--inbox": dict(required=True, help="the folder in which files arrive"),
    "--questions": dict(required=True, help="the questions' Parquet file or folder"),
    "--model": dict(
        required=True,
        type=pkgutil.resolve_name,
        help="your Model, as package.module:NAME",
    ),
    "--type": dict(choices=INSIGHT_TYPES, default="monthly"),
    "--user": dict(type=int, help="serve only this user"),
    "--run-id": dict(help="the id of a stopped run, to resume it"),
    "--installments": dict(
        type=int,
        help="how many times a run saves its progress; by default, as its size calls for",
    ),
    "--every": dict(
        help="such as '30 seconds'; without it, stop once the inbox is worked off"
    ),
    "--output": dict(
        help="a new folder for the result as Parquet; without it, show the first rows"
    ),
    "stream": dict(choices=[*SPAN_STREAMS, *FINANCE_STREAMS]),
    "user_id": dict(type=int),
    "question": dict(),
    "read": dict(choices=list(USER_QUERIES)),
    "query": dict(type=_resolve_query, help="<package>.<function>"),
    "folder": dict(help="a folder of <table>.parquet"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in arguments:
            flag = argument.removesuffix("?")
            subparser.add_argument(
                flag,
                **_ARGUMENTS[flag] | ({} if flag == argument else {"required": False}),
            )
        subparser.set_defaults(job=job, run_id=uuid.uuid4().hex)
    return parser
