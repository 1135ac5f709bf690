"""Load a migration's ledger, databases, sources, targets and rules from a TOML file.

Each section's entries are passed as constructor arguments to the corresponding class; see
``examples/billing.toml``. ``${NAME}`` in database settings expands to an environment variable.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from string import Template
from typing import NamedTuple

from pyspark.errors import ParseException
from pyspark.sql import SparkSession

from tableferry.database import Database
from tableferry.errors import InvalidConfig
from tableferry.loading.ledger import Ledger
from tableferry.loading.migration import Migration
from tableferry.operators.constraints import (
    Check,
    Constraint,
    ForeignKey,
    NotNull,
    Unique,
)
from tableferry.plans.rule import Rule
from tableferry.sources import (
    CatalogSource,
    DatabaseSource,
    FileSource,
    Source,
    delimited_source,
)
from tableferry.targets import CatalogTarget, DatabaseTarget, FolderTarget, Target

_SECTIONS = {"ledger", "databases", "sources", "targets", "rules"}
_CONSTRAINT_TYPES = {
    "not_null": NotNull,
    "check": Check,
    "unique": Unique,
    "foreign_key": ForeignKey,
}


class Config(NamedTuple):
    """A migration and the rules used to plan its next stage."""

    migration: Migration
    rules: list[Rule]

    def rule_for(self, target: str) -> Rule:
        for rule in self.rules:
            if rule.target == target:
                return rule
        raise InvalidConfig(f"there is no rule for the target {target!r}")


def read_config(spark: SparkSession, path: str | Path) -> Config:
    """Parse a config file without accessing any table. Raises ``InvalidConfig`` if it is invalid."""
    with _config_error_context(str(path)):
        raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_sections := sorted(raw_config.keys() - _SECTIONS):
            raise ValueError(f"unknown sections {unknown_sections}")
        ledger = Ledger(spark, raw_config["ledger"])

    def parse_section(section_name: str, factory: Callable[[dict], object]) -> dict:
        parsed = {}
        for name, entries in raw_config.get(section_name, {}).items():
            with _config_error_context(f"{section_name}.{name}"):
                parsed[name] = factory(dict(entries))
        return parsed

    databases = parse_section("databases", _parse_database)
    sources = parse_section("sources", lambda entries: _source(entries, databases))
    targets = parse_section(
        "targets", lambda entries: _target(spark, entries, databases)
    )
    with _config_error_context("rules"):
        rules = [_rule(dict(entries)) for entries in raw_config.get("rules", [])]
    return Config(Migration(ledger, sources, targets), rules)


def _parse_database(entries: dict) -> Database:
    def expand_env_vars(value: object) -> str:
        return Template(str(value)).substitute(os.environ)

    properties = {
        name: expand_env_vars(value)
        for name, value in entries.pop("properties", {}).items()
    }
    return Database(expand_env_vars(entries.pop("url")), properties, **entries)


def _source(entries: dict, databases: Mapping[str, Database]) -> Source:
    if "database" in entries:
        return DatabaseSource(databases[entries.pop("database")], **entries)
    if "table" in entries:
        return CatalogSource(**entries)
    if entries.get("format") == "delimited":
        del entries["format"]
        return delimited_source(**entries)
    return FileSource(**entries)


def _target(
    spark: SparkSession, entries: dict, databases: Mapping[str, Database]
) -> Target:
    entries["constraints"] = [
        _parse_constraint(dict(spec)) for spec in entries.get("constraints", [])
    ]
    if "database" in entries:
        return DatabaseTarget(spark, databases[entries.pop("database")], **entries)
    return (
        CatalogTarget(spark, **entries)
        if "table" in entries
        else FolderTarget(spark, **entries)
    )


def _parse_constraint(entries: dict) -> Constraint:
    return _CONSTRAINT_TYPES[entries.pop("kind")](**entries)


def _rule(entries: dict) -> Rule:
    # TOML has no null, so ``start_after = false`` means the rule has no starting cursor.
    if entries.get("start_after") is False:
        entries["start_after"] = None
    return Rule(**entries)


@contextmanager
def _config_error_context(place: str) -> Iterator[None]:
    try:
        yield
    except KeyError as error:
        raise InvalidConfig(f"{place}: {error} is not defined") from error
    except (OSError, ParseException, TypeError, ValueError) as error:
        raise InvalidConfig(f"{place}: {error}") from error
