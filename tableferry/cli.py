"""The command line: plan, run, resume and watch the migration that a file describes."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tableferry.config import read_config
from tableferry.errors import FerryError, JobsFailed
from tableferry.loading import repair
from tableferry.loading.job import Job
from tableferry.queries import get_builtin_jobs
from tableferry.session import build_session
from tableferry.streaming.loads import stream_rule
from tableferry.targets import FolderTarget
from tableferry.workspace import tidy

JOBS_FAILED, REFUSED = 1, 2


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. Returns 0, ``JOBS_FAILED``, or ``REFUSED`` if the request is unsound."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tableferry").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except FerryError as error:
        print(f"tableferry: {error}", file=sys.stderr)
        return JOBS_FAILED if isinstance(error, JobsFailed) else REFUSED
    return 0


def create(spark: SparkSession, options: Namespace) -> None:
    """Create the folder targets that do not exist yet."""
    for target in read_config(spark, options.config).migration.tables.targets.values():
        if isinstance(target, FolderTarget):
            target.create()


def plan(spark: SparkSession, options: Namespace) -> None:
    """Record a pending stage and print its jobs in running order, without moving any data."""
    migration, rules = read_config(spark, options.config)
    _print_job_results(migration.plan(rules, options.targets).jobs)


def copy(spark: SparkSession, options: Namespace) -> None:
    """Start, resume, retry or catch up single jobs."""
    _print_job_results(
        read_config(spark, options.config).migration.copy(*options.job_ids)
    )


def run(spark: SparkSession, options: Namespace) -> None:
    """Start, resume, retry or catch up a whole stage."""
    migration = read_config(spark, options.config).migration
    stage_id = (
        migration.ledger.last_copy_stage_id()
        if options.stage is None
        else options.stage
    )
    _print_job_results(migration.run(stage_id, options.workers).jobs)


def load(spark: SparkSession, options: Namespace) -> None:
    """Plan a stage and run it."""
    migration, rules = read_config(spark, options.config)
    stage = migration.plan(rules, options.targets)
    _print_job_results(migration.run(stage.stage_id, options.workers).jobs)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Append the source files that have arrived since the last time, whatever their keys."""
    config = read_config(spark, options.config)
    trigger = {"availableNow": True}
    rule = config.rule_for(options.target)
    stream_rule(
        config.migration, rule, options.skip_repeats, trigger
    ).awaitTermination()


def report(spark: SparkSession, options: Namespace) -> None:
    """Show state, volume, speed, progress and estimated finish, latest stage first."""
    loads = read_config(spark, options.config).migration.report(options.stage)
    loads.orderBy(loads.stage_id.desc(), "target_id").show(options.rows, truncate=False)


def verify(spark: SparkSession, options: Namespace) -> None:
    """Show the key ranges in which a target differs from its source, and whether by drift."""
    config = read_config(spark, options.config)
    ranges = repair.verify(
        config.migration, config.rule_for(options.target), options.width
    )
    ranges.filter("NOT is_equal").orderBy("range_start").show(options.rows)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Append the rows that a target's cursor has passed over."""
    config = read_config(spark, options.config)
    repair.backfill(config.migration, config.rule_for(options.target))


def merge(spark: SparkSession, options: Namespace) -> None:
    """Insert, update and delete until a folder target equals its source."""
    config = read_config(spark, options.config)
    repair.merge(config.migration, config.rule_for(options.target))


def job(spark: SparkSession, options: Namespace) -> None:
    """Run one of the ready-made jobs over a folder of tables."""
    with tidy():
        result = get_builtin_jobs()[options.name](spark, options.data_dir)
        if options.output is None:
            result.show(options.rows)
        else:
            result.write.parquet(options.output)


def _print_job_results(jobs: Sequence[Job]) -> None:
    """One tab-separated line per job, with its id first. Raises ``JobsFailed`` afterwards."""
    for each in jobs:
        place = (each.stage_id, each.rule.target, each.shard)
        print(each.job_id, *place, each.job_state, each.rows_done, sep="\t")
    if failed := [each for each in jobs if each.has_failed]:
        raise JobsFailed(failed)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tableferry", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    jobs = get_builtin_jobs()
    known = {
        "config": {"help": "the TOML file that describes the migration"},
        "targets": {
            "nargs": "*",
            "help": "only these targets (default: all that have a rule)",
        },
        "target": {"help": "a target that has a rule"},
        "job_ids": {"nargs": "+", "type": int, "metavar": "job_id"},
        "name": {
            "choices": sorted(jobs),
            "metavar": "name",
            "help": "one of the jobs below",
        },
        "data_dir": {"help": "the folder that holds the tables"},
        "--stage": {"type": int, "help": "the id of a stage"},
        "--workers": {
            "type": int,
            "default": 1,
            "help": "how many tables to load at a time",
        },
        "--skip-repeats": {"action": "store_true", "help": "load each key only once"},
        "--width": {
            "type": int,
            "default": 1_000_000,
            "help": "how many keys a range spans",
        },
        "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
        "--output": {"help": "a new folder for the whole result, as Parquet"},
    }

    def add(
        command: Callable[[SparkSession, Namespace], None],
        *names: str,
        epilog: str | None = None,
    ) -> None:
        own = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        own.set_defaults(command=command)
        for name in names:
            own.add_argument(name, **known[name])

    add(create, "config")
    add(plan, "config", "targets")
    add(copy, "config", "job_ids")
    add(run, "config", "--stage", "--workers")
    add(load, "config", "targets", "--workers")
    add(stream, "config", "target", "--skip-repeats")
    add(report, "config", "--stage", "--rows")
    add(verify, "config", "target", "--width", "--rows")
    add(backfill, "config", "target")
    add(merge, "config", "target")
    purposes = (
        f"{name}\n    {each.__doc__.splitlines()[0]}" for name, each in jobs.items()
    )
    add(job, "name", "data_dir", "--output", "--rows", epilog="\n".join(purposes))
    return parser
