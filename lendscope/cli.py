"""Analytics for library checkout counts on Apache Spark."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from lendscope.catalog import named_queries
from lendscope.jobs import (
    corrections,
    downloads,
    ingest,
    publish,
    refresh,
    reports,
    summaries,
    validation,
    warehouse,
)
from lendscope.jobs.support import DataCheckError
from lendscope.models import forecasts, format_classifier, seasonal_clusters, topics
from lendscope.models.results import store_results
from lendscope.session import build_session
from lendscope.sources.export_files import ExportFileError, ExportPaths
from lendscope.sources.exports import list_export_files, stream_export_files
from lendscope.sources.scratch import scratch_scope
from lendscope.sources.stored import read_stored_table, store
from lendscope.sources.tables import read_checkouts, read_table, stream_table
from lendscope.sources.views import register_view, run_sql
from lendscope.streaming import alerts, dashboards, exports, feed, revisions

Arguments = argparse.Namespace

MODEL_JOBS = {
    "seasonal-clusters": seasonal_clusters.seasonal_title_clusters,
    "format-forecast": forecasts.format_demand_forecast,
    "title-forecast": forecasts.title_demand_forecast,
    "format-classifier": format_classifier.missing_format_prediction,
    "topics": topics.subject_topics,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the head of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(named_queries().items()):
            print(f"{name:28} {inspect.getdoc(query)}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("lendscope").setLevel(logging.INFO)
    try:
        with scratch_scope():
            result = args.run(build_session(args.master, dict(args.conf)), args)
            if result is not None:
                result.show(args.rows, truncate=False)
    except (
        AnalysisException,
        SparkRuntimeException,
        DataCheckError,
        ExportFileError,
        OSError,
    ) as failure:
        raise SystemExit(f"lendscope: {failure}") from failure


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a data folder."""
    result = named_queries()[args.name](spark, args.data)
    return store(result, f"{args.out}/{args.name}") if args.out else result


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer a SQL statement on the view 'library'."""
    register_view(read_checkouts(spark, args.data), strict=args.strict)
    return run_sql(spark, args.statement, args.parameters)


def _show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print a table that a job has written."""
    return read_stored_table(spark, args.table)


def _files(spark: SparkSession, args: Arguments) -> DataFrame:
    """List which CSV files form which export, and which are copies."""
    files = list_export_files(spark, _parse_export_paths(args), known_columns=False)
    return files.select("export_id", "path", "copy_of", "header_text").orderBy(
        "export_id", "path"
    )


def _schema(spark: SparkSession, args: Arguments) -> None:
    """Print and store the columns and types of raw CSV files."""
    schema = reports.raw_schema_report(spark, _parse_export_paths(args), args.out)
    schema.show(schema.count(), truncate=False)


def _downloads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge repeated downloads into one table, or log the changes between them."""
    if args.kind == "changes":
        return downloads.log_download_changes(
            spark, _parse_export_paths(args), args.out
        )
    return downloads.consolidate_downloads(
        spark, _parse_export_paths(args), args.out
    ).ledger()


def _warehouse(spark: SparkSession, args: Arguments) -> DataFrame:
    """Split the checkout table into a catalog of items and slim facts."""
    return (
        warehouse.Warehouse(spark, args.out)
        .load(read_checkouts(spark, args.data), args.load_id)
        .item_summary()
    )


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load CSV exports into a checkout table, with a quarantine."""
    return ingest.load_exports(
        spark, _parse_export_paths(args), args.out, args.multiline
    ).ledger()


def _quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the lines of CSV exports that cannot be loaded."""
    return ingest.quarantine_exports(spark, _parse_export_paths(args), args.out)


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a standard report straight from CSV exports."""
    report = {
        "profile": partial(
            reports.basic_profile_report, export_columns=args.export_columns
        ),
        "seasonality": reports.holiday_seasonality_report,
        "trends": reports.format_trends_report,
    }[args.kind]
    return report(spark, _parse_export_paths(args), args.out, strict=args.strict)


def _summarize(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild stored summaries of the checkout table."""
    job = {
        "reports": refresh.refresh_summaries,
        "cube": summaries.store_cube,
        "sketches": summaries.store_title_sketches,
        "sample": summaries.store_sample,
    }[args.kind]
    return job(read_checkouts(spark, args.data), args.out)


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check the counts, and split the rows into accepted and quarantined ones."""
    checkouts = read_checkouts(spark, args.data)
    validation.check_counts(checkouts, args.out)
    if args.strict:
        validation.require_readable_counts(spark, args.out)
    return validation.validate_rows(checkouts, args.out).fault_counts.read()


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the checkout table as CSV files, and print their folder."""
    print(publish.publish_csv(read_checkouts(spark, args.data), args.out))


def _correct(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply a batch of corrections to a stored table."""
    batch = read_table(spark, args.data, "checkout_revisions")
    if args.kind == "history":
        return corrections.update_revision_history(batch, args.out)
    job = (
        corrections.merge_revisions
        if args.kind == "totals"
        else corrections.restate_format_trends
    )
    return job(read_checkouts(spark, args.data), batch, args.out)


def _model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit a model and store its results."""
    return store_results(
        MODEL_JOBS[args.kind](read_checkouts(spark, args.data)), args.out
    )[-1]


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Follow the feed, the corrections or, with 'exports', a landing folder of CSV files."""
    if args.kind == "exports":
        start = exports.start_export_load
        inputs = [stream_export_files(spark, args.data)]
    elif args.kind == "revisions":
        start = revisions.start_revision_state
        inputs = [stream_table(spark, args.data, "checkout_revisions")]
    else:
        start = {
            "messages": feed.start_feed_append,
            "health": feed.start_feed_health,
            "format-mix": dashboards.start_format_mix,
            "top-titles": dashboards.start_top_titles,
            "alerts": alerts.start_watchlist_alerts,
        }[args.kind]
        inputs = [stream_table(spark, args.data, "checkout_feed")]
        if args.kind == "format-mix":
            inputs.append(read_checkouts(spark, args.data))
        if args.kind == "alerts":
            inputs.append(read_table(spark, args.data, "title_watchlist"))
    start(*inputs, args.out, args.interval).awaitTermination()


def _parse_export_paths(args: Arguments) -> ExportPaths:
    """The paths as they are, or grouped by export if all have the form ``<id>=<path>``."""
    matches = [re.fullmatch(r"([0-9]+)=(.+)", path) for path in args.exports]
    if not all(matches):
        return args.exports
    groups = {}
    for match in matches:
        groups.setdefault(int(match[1]), []).append(match[2])
    return groups


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"'{text}' is not of the form name=value")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendscope", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="Spark setting as name=value",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows of the result to print"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    options = {
        "exports": {
            "nargs": "+",
            "help": "export files, folders or glob patterns; or each as <export id>=<path>",
        },
        "--export-columns": {
            "action": "store_true",
            "help": "let the profile also type the exports' own columns",
        },
        "--load-id": {
            "type": int,
            "default": 1,
            "help": "number of this load; a repeated one replaces its facts",
        },
        "--data": {"required": True, "help": "folder with the input tables"},
        "--out": {"required": True, "help": "folder for the result tables"},
        "--strict": {"action": "store_true", "help": "stop on an unreadable count"},
        "--multiline": {
            "action": "store_true",
            "help": "let quoted fields run over several lines",
        },
        "--interval": {
            "help": "keep running, with a batch every so often, such as '1 minute'"
        },
        "--parameters": {
            "type": json.loads,
            "help": "JSON object with the values of :named parameters",
        },
        "statement": {"help": "SQL text"},
        "table": {"help": "the table's folder"},
    }

    def command(
        run: Callable, *names: str, kinds: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        if kinds:
            subparser.add_argument("kind", choices=kinds)
        for name in names:
            subparser.add_argument(name, **options[name])
        return subparser

    query = command(_query, "--data")
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the command 'list'"
    )
    query.add_argument("--out", help="folder in which to store the result")
    command(_sql, "statement", "--data", "--parameters", "--strict")
    command(_show, "table")
    command(_files, "exports")
    command(_schema, "exports", "--out")
    command(_downloads, "exports", "--out", kinds=["merge", "changes"])
    command(_warehouse, "--data", "--out", "--load-id")
    command(_ingest, "exports", "--out", "--multiline")
    command(_quarantine, "exports", "--out")
    command(
        _report,
        "exports",
        "--out",
        "--strict",
        "--export-columns",
        kinds=["profile", "seasonality", "trends"],
    )
    command(
        _summarize, "--data", "--out", kinds=["reports", "cube", "sketches", "sample"]
    )
    command(_validate, "--data", "--out", "--strict")
    command(_publish, "--data", "--out")
    command(_correct, "--data", "--out", kinds=["totals", "history", "trends"])
    command(_model, "--data", "--out", kinds=list(MODEL_JOBS))
    streams = [
        "exports",
        "revisions",
        "messages",
        "health",
        "format-mix",
        "top-titles",
        "alerts",
    ]
    command(_stream, "--data", "--out", "--interval", kinds=streams)
    return parser
