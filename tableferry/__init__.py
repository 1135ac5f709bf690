"""Rule-driven table loads and migrations on Spark: sharded, batched, resumable and audited."""

from tableferry.errors import (
    FerryError,
    InvalidConfig,
    InvalidRule,
    JobsFailed,
    LoadError,
    UnknownJob,
    UnknownTable,
)
from tableferry.loading.job import Job, Stage
from tableferry.loading.ledger import Ledger
from tableferry.loading.migration import Migration
from tableferry.operators.constraints import Check, Fits, ForeignKey, NotNull, Unique
from tableferry.plans.rule import Rule
from tableferry.sources import (
    CatalogSource,
    FileSource,
    FrameSource,
    delimited_source,
)
from tableferry.targets import CatalogTarget, FolderTarget

__all__ = [
    "CatalogSource",
    "CatalogTarget",
    "Check",
    "FerryError",
    "FileSource",
    "Fits",
    "FolderTarget",
    "ForeignKey",
    "FrameSource",
    "InvalidConfig",
    "InvalidRule",
    "Job",
    "JobsFailed",
    "Ledger",
    "LoadError",
    "Migration",
    "NotNull",
    "Rule",
    "Stage",
    "Unique",
    "UnknownJob",
    "UnknownTable",
    "delimited_source",
]
