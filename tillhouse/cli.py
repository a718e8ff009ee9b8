"""Command-line interface, run with ``python -m tillhouse COMMAND`` or ``spark-submit``."""

import argparse
import datetime
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse import queries, schemas
from tillhouse.errors import DataQualityError
from tillhouse.jobs import (
    compaction,
    corrections,
    curate,
    end_to_end,
    export,
    purge,
    report,
    stage,
)
from tillhouse.session import create_session
from tillhouse.sources import catalog
from tillhouse.sources.exports import read_export
from tillhouse.sources.lake import Lake
from tillhouse.sources.zone import Zone
from tillhouse.streaming import facts, feeds, matching, summaries, workbooks

_FACT_TABLES = {
    table.name: table for table in schemas.PROCESSED_TABLES if table.by_month
}
_UPLOAD_KINDS = (
    schemas.SALES_KIND,
    schemas.CASH_KIND,
    *(sheet.table for sheet in schemas.SHEETS),
)
# Maps each streaming job name to its function and the schemas of its Parquet input streams.
_STREAMING_JOBS = {
    "lines": (facts.curate_lines, [schemas.RAW_LINES]),
    "rejects": (facts.quarantine_lines, [schemas.RAW_LINES]),
    "tickets": (facts.dedupe_tickets, [schemas.RAW_TICKETS]),
    "resends": (facts.upsert_resends, [schemas.TICKET_RESENDS]),
    "daily": (summaries.summarise_days, [schemas.RAW_TICKETS]),
    "products": (summaries.summarise_products, [schemas.RAW_LINES]),
    "windows": (summaries.slide_revenue, [schemas.RAW_TICKETS]),
    "match": (matching.match_lines, [schemas.RAW_TICKETS, schemas.RAW_LINES]),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public :mod:`tillhouse.queries` functions that take ``spark`` and ``data_dir``."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(queries.__path__)
        if module_info.name != "inputs"
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _get_processed_zone(spark: SparkSession, args: argparse.Namespace) -> Zone:
    return Zone(spark, Lake(args.lake).processed, args.id_type)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)


def _kind(argument: str) -> tuple[str, str]:
    pattern, _, kind = argument.rpartition("=")
    if not pattern or kind not in _UPLOAD_KINDS:
        raise argparse.ArgumentTypeError(
            f"expected PATTERN=KIND, with one of {', '.join(_UPLOAD_KINDS)}"
        )
    return pattern, kind


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    result = stage.stage_uploads(spark, args.source, args.lake, args.strict, args.kind)
    print(json.dumps(result.written))


def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    staging_path = args.staging or Lake(args.lake).staging
    counts = curate.curate(
        spark, staging_path, args.lake, args.strict, args.id_type, args.missing
    )
    print(json.dumps(counts))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lake(args.lake)
    reports = report.run_reports(
        spark, lake.processed, args.database, lake.reports, args.id_type
    )
    for name, df in reports.items():
        print(name)
        df.show(truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    counts = end_to_end.run_all(
        spark,
        args.source,
        args.lake,
        args.database,
        args.strict,
        args.stop_after,
        args.kind,
    )
    print(json.dumps(counts))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog.register(_get_processed_zone(spark, args), args.database)
    _write_or_show(catalog.run_sql(spark, args.database, args.statement), args)


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    tickets_df = read_export(spark, args.data_dir, "pos_ticket_resends")
    lines_df = read_export(spark, args.data_dir, "pos_line_resends")
    corrections.apply_corrections(
        _get_processed_zone(spark, args),
        tickets_df,
        lines_df,
        Lake(args.lake),
        args.database,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    tickets_df = read_export(spark, args.data_dir, "pos_tickets")
    resends_df = read_export(spark, args.data_dir, "pos_ticket_resends")
    zone = _get_processed_zone(spark, args)
    corrections.backfill_month(zone, tickets_df, resends_df, args.year, args.month)
    corrections.refresh_downstream_outputs(zone, Lake(args.lake), args.database)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        json.dumps(
            export.export_summaries(
                _get_processed_zone(spark, args), Lake(args.lake).exports
            )
        )
    )


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    purge.purge_personal_data(
        spark, args.staging or Lake(args.lake).staging, args.cutoff
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    zone = _get_processed_zone(spark, args)
    table = _FACT_TABLES[args.table]
    print(
        json.dumps(
            {"months": compaction.compact(zone, table, args.file_bytes, args.database)}
        )
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    zone = Zone(spark, args.zone)
    workbooks.stage_folder(args.folder, zone, args.every, args.kind).awaitTermination()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job, input_schemas = _STREAMING_JOBS[args.job]
    if len(args.folders) != len(input_schemas):
        raise SystemExit(f"The job {args.job} reads {len(input_schemas)} folder(s)")
    streams = [
        feeds.read_parquet_stream(spark, folder, schemas.to_ddl(columns))
        for folder, columns in zip(args.folders, input_schemas, strict=True)
    ]
    job(*streams, Zone(spark, args.zone, args.id_type), args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "source": {
            "nargs": "+",
            "help": "folders of uploads, or Parquet tables that pack them",
        },
        "folder": {"help": "where uploads land"},
        "lake": {"help": "root folder of the lake"},
        "zone": {"help": "folder for the job's tables and checkpoint"},
        "data_dir": {"help": "folder of export tables"},
        "statement": {"help": "SQL over transactions, items, products and daily"},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "table": {"choices": list(_FACT_TABLES)},
        "cutoff": {
            "type": datetime.date.fromisoformat,
            "help": "first date that counts as recent",
        },
        "job": {"choices": list(_STREAMING_JOBS)},
        "folders": {
            "nargs": "+",
            "help": "where files land; for match, tickets and then lines",
        },
        "year": {"type": int},
        "month": {"type": int, "choices": range(1, 13), "metavar": "month"},
        "--staging": {"help": "staging zone, if not that of the lake"},
        "--strict": {
            "action": "store_true",
            "help": "stop at unsound workbooks or bad dates",
        },
        "--kind": {
            "type": _kind,
            "action": "append",
            "default": [],
            "help": "as 'gastos*=caja'",
        },
        "--missing": {
            "nargs": "+",
            "default": (),
            "help": "texts that mean null, such as NA",
        },
        "--file-bytes": {"type": int, "default": compaction.DEFAULT_FILE_BYTES},
        "--database": {"default": "tillhouse"},
        "--id-type": {"choices": ["string", "bigint"], "default": "string"},
        "--stop-after": {
            "choices": end_to_end.STAGES,
            "default": end_to_end.STAGES[-1],
        },
        "--every": {
            "help": "keep running and look for files at this interval, e.g. '5 minutes'"
        },
        "--output": {"help": "write the whole result as Parquet to this new folder"},
        "--rows": {
            "type": int,
            "default": 40,
            "help": "rows to print when there is no --output",
        },
    }
    commands = {
        _run: (
            "source lake --database --strict --stop-after --kind",
            "stage, curate and report",
        ),
        _stage: (
            "source lake --strict --kind",
            "archive uploads and write the staging tables",
        ),
        _curate: (
            "lake --staging --strict --id-type --missing",
            "publish the processed tables",
        ),
        _report: ("lake --database --id-type", "deliver the eight reports"),
        _sql: (
            "lake statement --database --id-type --output --rows",
            "run your own SQL",
        ),
        _correct: (
            "lake data_dir --database --id-type",
            "apply resent tickets and their lines",
        ),
        _backfill: (
            "lake data_dir year month --database --id-type",
            "rebuild a month of tickets",
        ),
        _export: ("lake --id-type", "export the summaries and reports as sorted CSV"),
        _purge: ("lake cutoff --staging", "erase old contact details from staging"),
        _compact: (
            "lake table --file-bytes --database --id-type",
            "merge a table's small files",
        ),
        _watch: ("folder zone --every --kind", "stage sales workbooks as they land"),
        _stream: ("job zone folders --every --id-type", "run a streaming job"),
        _query: ("name data_dir --output --rows", "run a ready-made query"),
    }
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Point-of-sale analytics"
    )
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, (arg_names, help_text) in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__[1:].replace("_", "-"), help=help_text
        )
        subparser.set_defaults(action=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with a message and non-zero status on invalid data or a missing file."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.action(create_session(args.master), args)
    except (DataQualityError, FileNotFoundError) as error:
        raise SystemExit(f"Stopped: {error}") from error
