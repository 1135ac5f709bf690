"""Library exceptions and helpers for classifying Spark errors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException

SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Maps standard SQLSTATE values and classes to the recorded error code, most specific first.
_CODE_BY_SQLSTATE = {
    "22001": "overflow",
    "22003": "overflow",
    "23502": "missing_value",
    "23503": "orphan",
    "23505": "duplicate_key",
    "P0001": "bad_value",
    "22": "bad_value",
    "23": "check_failed",
    "08": "link_lost",
}
_PLAN_OR_STACK_TRACE_PATTERN = re.compile(r";\n|\n\s*(?:at |JVM stacktrace)")


class FerryError(Exception):
    """Base class for all errors raised by this library."""


class UnknownTable(FerryError):
    """The requested source or target does not exist."""


class UnknownJob(FerryError):
    """The requested job or stage is not in the ledger."""


class InvalidRule(FerryError):
    """A rule is invalid and cannot be planned."""


class InvalidConfig(FerryError):
    """A configuration file cannot be read or parsed."""


class LoadError(FerryError):
    """A load step failed. ``code`` is a short error code, such as ``overflow``."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code

    @property
    def is_caused_by_rows(self) -> bool:
        """Whether this is a data error, so the same step could succeed on other rows."""
        return self.code in ("overflow", "bad_value")


class JobsFailed(FerryError):
    """One or more of the requested jobs failed. ``jobs`` holds their persisted records."""

    def __init__(self, jobs):
        self.jobs = list(jobs)
        super().__init__("; ".join(job.describe() for job in self.jobs))


def as_load_error(error: Exception, default_code: str = "error") -> LoadError:
    """Convert a Spark or database error to a ``LoadError`` with an error code and no stack trace."""
    if isinstance(error, LoadError):
        return error
    if isinstance(error, UnknownTable):
        return LoadError("unknown_table", str(error))
    matching_codes = (
        code
        for state in sql_states(error)
        for prefix, code in _CODE_BY_SQLSTATE.items()
        if state.startswith(prefix)
    )
    causes = list(_iter_java_causes(error))
    class_names = {cause.getClass().getSimpleName() for cause in causes}
    if isinstance(error, PythonException) or "PythonException" in class_names:
        default_code = "bad_value"
    message = (
        (causes[-1].getMessage() or causes[-1].toString()) if causes else str(error)
    )
    return LoadError(
        next(matching_codes, default_code),
        _PLAN_OR_STACK_TRACE_PATTERN.split(message)[0].strip(),
    )


def sql_states(error: Exception) -> list[str]:
    """Return the SQLSTATE values of a JVM error and its causes, outermost first."""
    states = (
        getattr(cause, getter)()
        for cause in _iter_java_causes(error)
        for getter in {"getSqlState", "getSQLState"}.intersection(dir(cause))
    )
    return [state for state in states if state]


def _iter_java_causes(error: Exception) -> Iterator:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        yield cause
        cause = cause.getCause()


@contextmanager
def failing_as(code: str) -> Iterator[None]:
    """Re-raise any Spark error in the block as a :class:`LoadError` with the given code."""
    try:
        yield
    except SPARK_ERRORS as error:
        raise LoadError(code, str(as_load_error(error))) from error
