"""Run the road-traffic jobs. A topic is kafka://host:port/name or a folder of Parquet messages."""

import argparse
import logging
import signal
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from roadflow import scratch
from roadflow.jobs import kpi_run, lake_upkeep, merges, replays
from roadflow.jobs.lake_table import LakeTable
from roadflow.operators import lake_audit
from roadflow.plans import catalog
from roadflow.schemas import TABLE_SCHEMAS
from roadflow.session import get_spark_session
from roadflow.sources.kpi_store import KpiHistory, KpiStore
from roadflow.sources.lake import Lake, parse_readings
from roadflow.sources.tables import stream_parquet
from roadflow.sources.topic import open_topic
from roadflow.streaming import boards, consumers, feeds
from roadflow.streaming.job import Consumer, StreamJob
from roadflow.streaming.monitor import LagMonitor

log = logging.getLogger("roadflow")

MAX_DISPLAY_ROWS = 50


def _read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


# Factories that open a streaming job's extra inputs (besides its topic and folder) from a path.
_STREAM_INPUTS = {
    "lake": Lake,
    "history": lambda spark, path: _read_table(spark, "lake_readings", path),
    "reports": lambda spark, path: stream_parquet(
        spark, path, TABLE_SCHEMAS["incident_reports"]
    ),
}
_STREAM_OPTIONS = ("batch_size", "interval_seconds", "validated_topic", "error_topic")
_STREAMS = {
    "ingest": (consumers.Ingestor,),
    "land": (consumers.LakeWriter, "lake"),
    "refresh": (consumers.KpiRefresher, "lake"),
    "alerts": (feeds.AlertStream,),
    "dedup": (feeds.DeduplicatedReadingStream,),
    "counters": (feeds.QualityCounterStream,),
    "incident-matches": (feeds.IncidentMatchStream, "reports"),
    "slow-traffic": (feeds.SlowTrafficStream, "history"),
    "zone-windows": (boards.ZoneWindowView,),
    "sensor-board": (boards.SensorStatusView,),
    "alert-sessions": (boards.AlertSessionView,),
}


def _shutdown_on_signal() -> Event:
    shutdown = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: shutdown.set())
    return shutdown


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=80)


def _run_stream(
    kind: type[StreamJob], needs: Sequence[str], spark: SparkSession, args: Namespace
) -> None:
    inputs = (_STREAM_INPUTS[name](spark, getattr(args, name)) for name in needs)
    options = {
        name: value for name, value in vars(args).items() if name in _STREAM_OPTIONS
    }
    job = kind(spark, args.topic, args.folder, *inputs, **options)
    if args.once:
        job.drain()
    else:
        job.run_until(_shutdown_on_signal())
    if isinstance(job, Consumer):
        job.totals().show()


def _kpis(spark: SparkSession, args: Namespace) -> None:
    """Scan the lake, and write the four KPI tables and a run report."""
    store = (KpiHistory if args.append else KpiStore)(spark, args.folder)
    run_job = partial(
        kpi_run.run_kpi_job,
        Lake(spark, args.lake),
        store,
        with_archive=not args.live_only,
    )
    shutdown = _shutdown_on_signal() if args.every else None
    while True:
        with scratch.tidied(spark):
            run_job()
        if shutdown is None or shutdown.wait(args.every):
            return


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of dates in the KPI tables from the lake and its archive."""
    kpi_run.rebuild_dates(
        Lake(spark, args.lake), KpiStore(spark, args.folder), args.first, args.last
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new lake files into a typed table partitioned by day."""
    LakeTable(spark, args.folder).load(Lake(spark, args.lake))


def _system(spark: SparkSession, args: Namespace) -> None:
    """Land new topic messages in the lake, then compute the KPI tables."""
    kpi_run.run_topic_to_kpis(spark, args.topic, args.lake, args.folder)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of readings to the topic."""
    replays.publish(_read_table(spark, "lake_readings", args.history), args.topic)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Repair rejected messages using the roads reference table."""
    replays.repair_rejects(
        args.topic.retained(spark), _read_table(spark, "roads", args.roads), args.folder
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert topic messages into a table, keeping the latest per sensor and timestamp."""
    merges.KeyedMessages(spark, args.folder).load(args.topic.retained(spark))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the topic's valid messages into the table of current readings."""
    table = merges.ReadingHistory(spark, args.folder)
    table.initialize(_read_table(spark, "lake_readings", args.history))
    table.merge(args.topic.retained(spark)).groupBy("action").count().show()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the lake with missing readings from the topic."""
    lake_upkeep.backfill(args.topic.retained(spark), Lake(spark, args.lake))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the lake with fewer, larger files."""
    lake_upkeep.compact(Lake(spark, args.lake), Lake(spark, args.folder))


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move partitions dated before the cutoff to the lake's archive folder."""
    lake_upkeep.archive(Lake(spark, args.lake), args.cutoff)


def _inventory(spark: SparkSession, args: Namespace) -> None:
    """List the lake's folders with their file and line counts."""
    lake = Lake(spark, args.lake)
    _write_or_show(
        lake_audit.inventory(lake.files(), parse_readings(lake.lines())).orderBy(
            "folder"
        ),
        args,
    )


def _storage(spark: SparkSession, args: Namespace) -> None:
    """Report size, file count and freshness of the lake's folders."""
    _write_or_show(
        lake_audit.storage_stats(Lake(spark, args.lake).files()).orderBy(
            "depth", "folder"
        ),
        args,
    )


def _lag(spark: SparkSession, args: Namespace) -> None:
    """Log consumer progress, and warn when lag exceeds the threshold."""
    consumer_folders = {folder: folder for folder in args.consumer}
    monitor = LagMonitor(spark, args.topic, consumer_folders, args.folder, args.max_lag)
    if args.once:
        monitor.check().show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        monitor.run_until(_shutdown_on_signal(), args.interval_seconds)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    _write_or_show(catalog.get_all_queries()[args.name](spark, args.data_dir), args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the first line of the job's docstring as help."""
    parser = argparse.ArgumentParser(prog="roadflow", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; not needed with spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    argument_options = {
        "topic": {"type": open_topic},
        "cutoff": {
            "type": date.fromisoformat,
            "help": "the first day that stays, as YYYY-MM-DD",
        },
        "first": {"type": date.fromisoformat, "help": "the first date, as YYYY-MM-DD"},
        "last": {"type": date.fromisoformat, "help": "the last date, included"},
        "name": {
            "choices": catalog.get_all_queries(),
            "metavar": "name",
            "help": "one of those below",
        },
        "folder": {"help": "where the job keeps its output and progress"},
    }

    def add_command(
        name: str, run: Callable, *arguments: str, doc_source: object = None
    ) -> argparse.ArgumentParser:
        summary = (doc_source or run).__doc__.splitlines()[0].replace("``", "")
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=run)
        for argument in arguments:
            command.add_argument(argument, **argument_options.get(argument, {}))
        return command

    for name, (job_cls, *inputs) in _STREAMS.items():
        stream = add_command(
            name,
            partial(_run_stream, job_cls, inputs),
            "topic",
            "folder",
            *inputs,
            doc_source=job_cls,
        )
        stream.add_argument(
            "--batch-size", type=int, help="most messages (Kafka) or files per batch"
        )
        stream.add_argument(
            "--interval-seconds",
            type=float,
            default=job_cls.default_interval_seconds,
            help="seconds between batches (default: %(default)s)",
        )
        stream.add_argument(
            "--once", action="store_true", help="stop when the topic is used up"
        )
        if job_cls is consumers.Ingestor:
            stream.add_argument(
                "--validated-topic", type=open_topic, help="pass valid readings on"
            )
            stream.add_argument(
                "--error-topic", type=open_topic, help="pass dead letters on"
            )

    kpis = add_command("kpis", _kpis, "lake", "folder")
    kpis.add_argument(
        "--append", action="store_true", help="keep the rows of every run"
    )
    kpis.add_argument(
        "--live-only", action="store_true", help="leave archived readings out"
    )
    kpis.add_argument(
        "--every", type=float, metavar="SECONDS", help="repeat until stopped"
    )
    add_command("rebuild", _rebuild, "lake", "folder", "first", "last")
    add_command("load", _load, "lake", "folder")
    add_command("system", _system, "topic", "folder", "lake")
    add_command("publish", _publish, "history", "topic")
    add_command("repair", _repair, "topic", "folder", "roads")
    add_command("upsert", _upsert, "topic", "folder")
    add_command("merge", _merge, "topic", "folder", "history")
    add_command("backfill", _backfill, "topic", "lake")
    add_command("compact", _compact, "lake", "folder")
    add_command("archive", _archive, "lake", "cutoff")

    lag = add_command("lag", _lag, "topic", "folder")
    lag.add_argument(
        "consumer", nargs="+", help="folder of an ingest, land or refresh job"
    )
    lag.add_argument(
        "--max-lag", type=float, default=600, help="seconds (default: %(default)s)"
    )
    lag.add_argument(
        "--interval-seconds", type=float, default=60, help="longer than any consumer's"
    )
    lag.add_argument(
        "--once", action="store_true", help="check once instead of repeatedly"
    )

    query = add_command("query", _query, "name", "data_dir")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:27}{query_fn.__doc__}"
        for name, query_fn in catalog.get_all_queries().items()
    )
    for report in (
        query,
        add_command("inventory", _inventory, "lake"),
        add_command("storage", _storage, "lake"),
    ):
        report.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one job and return the exit code: 0 on success, 1 on failure."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = spark or get_spark_session(master=args.master)
        with scratch.tidied(spark):
            args.run(spark, args)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
