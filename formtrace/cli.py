"""The command line. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from formtrace.catalog import QUERIES
from formtrace.operators.fill import FILL_POLICIES
from formtrace.plans import access, archive, corrections, publish, stages
from formtrace.plans.refresh import refresh_and_publish
from formtrace.plans.uploads import add_uploads
from formtrace.schema import LATE_READINGS, LOGGER_FILES
from formtrace.session import get_session
from formtrace.sources import compaction
from formtrace.sources.csv_export import export_csv
from formtrace.sources.files import Location
from formtrace.sources.inputs import SchemaError, read_with_schema_check
from formtrace.sources.tables import IncompleteTableError, Table
from formtrace.streaming import features, ingest, monitors

_STREAMING_JOBS = {
    "raw": ingest.RawIngest,
    "latest-values": ingest.LatestValues,
    "run-report": monitors.RunReport,
    "sessions": monitors.ActivitySessions,
    "force-windows": monitors.ForceWindows,
    "pairs": monitors.ForcePositionPairs,
    "features": features.MotionFeatures,
}


def _refresh(args: Namespace) -> None:
    """Reload the raw table from the landing folder, then build and publish all others."""
    spark = get_session()
    warehouse = Location(spark, args.warehouse)
    if args.drop_corrections:
        corrections.drop_corrections(warehouse)
    reused = refresh_and_publish(
        spark,
        args.landing,
        args.warehouse,
        args.published,
        args.resume,
        args.fill_policy,
    )
    if args.database:
        publish.register(warehouse, Location(spark, args.published), args.database)
    for table, was_reused in reused.items():
        print(f"{table}: {'reused' if was_reused else 'built'}")


def _rebuild(args: Namespace) -> None:
    """Build and publish all tables from the raw table, as streams and uploads have left it."""
    _refresh(Namespace(**vars(args), landing=None))


def _correct(args: Namespace) -> None:
    """Apply late readings to the tables of an earlier refresh."""
    spark = get_session()
    warehouse = Location(spark, args.warehouse)
    runs = corrections.recompute_runs(
        warehouse, read_with_schema_check(spark, args.late, LATE_READINGS)
    )
    _publish_if_requested(warehouse, args)
    print(f"{runs.count()} runs recomputed")


def _archive(args: Namespace) -> None:
    """Move the runs that ended before an instant out of the detail tables."""
    warehouse = Location(get_session(), args.warehouse)
    archive.archive_runs(warehouse, args.before)
    _publish_if_requested(warehouse, args)


def _restore(args: Namespace) -> None:
    """Move archived runs back into the detail tables."""
    spark = get_session()
    warehouse = Location(spark, args.warehouse)
    archive.restore_runs(
        warehouse, spark.createDataFrame(zip(args.run_uuid), "run_uuid BIGINT")
    )
    _publish_if_requested(warehouse, args)


def _compact(args: Namespace) -> None:
    """Merge a table's small files. Stop the stream that writes to it first."""
    table = Table(Location(get_session(), args.warehouse), args.table)
    before = compaction.count_files(table)
    compaction.compact(table, args.megabytes << 20)
    print(f"{before} files before, {compaction.count_files(table)} after")


def _sql(args: Namespace) -> None:
    """Answer a SQL query over the raw table and the published ones, by their names."""
    spark = get_session()
    folders = (Location(spark, folder) for folder in (args.warehouse, args.published))
    publish.register(*folders, args.database)
    _write_or_show(publish.answer(spark, args.statement, args.database), args)


def _fetch(args: Namespace) -> None:
    """Fetch one run from a published table."""
    table = Table(Location(get_session(), args.published), args.table)
    _write_or_show(access.fetch_run(table, args.run_uuid, args.since, args.until), args)


def _export(args: Namespace) -> None:
    """Export the published wide table as CSV files."""
    spark = get_session()
    wide = Table(Location(spark, args.published), stages.WIDE).read()
    export_csv(wide, Location(spark, args.target))


def _ingest(args: Namespace) -> None:
    """Add uploaded logger files to the raw table, and what they hold amiss to a quarantine."""
    spark = get_session()
    uploads = read_with_schema_check(spark, args.uploads, LOGGER_FILES)
    readings = add_uploads(uploads, Location(spark, args.warehouse))
    print(f"{readings.read().count()} readings in {readings.folder.uri}")


def _stream(args: Namespace) -> None:
    """Keep a table current as files land."""
    job = _STREAMING_JOBS[args.job](Location(get_session(), args.warehouse))
    job.run(args.landing, args.every, args.files_per_batch)


def _query(args: Namespace) -> None:
    """Run one of the listed jobs on a data folder."""
    _write_or_show(QUERIES[args.name](get_session(), args.data_dir), args)


def _list(args: Namespace) -> None:
    """List the jobs that run on a data folder."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _publish_if_requested(warehouse: Location, args: Namespace) -> None:
    if args.published:
        publish.publish(warehouse, Location(warehouse.spark, args.published))


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="formtrace")
    commands = parser.add_subparsers(required=True)

    def command(action, *folders: str) -> ArgumentParser:
        added = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        added.set_defaults(action=action)
        for folder in folders:
            added.add_argument(folder)
        return added

    folders = "warehouse", "published"
    for build in (command(_refresh, "landing", *folders), command(_rebuild, *folders)):
        build.add_argument(
            "--resume", action="store_true", help="keep tables that are up to date"
        )
        build.add_argument("--fill-policy", choices=FILL_POLICIES, default="midpoint")
        build.add_argument("--database", help="register the tables in this database")
        build.add_argument(
            "--drop-corrections", action="store_true", help="forget them first"
        )

    correct = command(_correct, "late", "warehouse")
    archiving = command(_archive, "warehouse")
    restoring = command(_restore, "warehouse")
    archiving.add_argument(
        "before", type=_instant, help="ISO-8601, UTC unless it names a zone"
    )
    restoring.add_argument("run_uuid", type=int, nargs="+")
    for update in (correct, archiving, restoring):
        update.add_argument("--published", help="publish here afterwards")

    compact = command(_compact, "warehouse")
    compact.add_argument("--table", default=stages.RAW)
    compact.add_argument("--megabytes", type=int, default=compaction.TARGET_BYTES >> 20)

    sql = command(_sql, *folders, "statement")
    sql.add_argument("--database", default="default")

    command(_export, "published", "target")
    command(_ingest, "uploads", "warehouse")

    fetch = command(_fetch, "published")
    fetch.add_argument("run_uuid", type=int)
    fetch.add_argument("--table", choices=stages.PROCESSED, default=stages.WIDE)
    for bound in ("--since", "--until"):
        fetch.add_argument(
            bound, type=_instant, help="ISO-8601, UTC unless it names a zone"
        )

    stream = command(_stream, "landing", "warehouse")
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    stream.add_argument("--files-per-batch", type=int)

    query = command(_query, "data_dir")
    query.add_argument("name", choices=QUERIES, metavar="name")
    for shows_rows in (fetch, query, sql):
        shows_rows.add_argument(
            "--output", help="a new Parquet folder; without it, show some rows"
        )

    command(_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formtrace").setLevel(logging.INFO)
    try:
        args.action(args)
    except (SchemaError, IncompleteTableError, FileExistsError) as refusal:
        raise SystemExit(f"formtrace: {refusal}") from refusal
