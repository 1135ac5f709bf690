"""Job states and progress report metrics, computed without floating-point arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUNNING = "running"
FAILED = "failed"
PENDING = "pending"
COMPLETED = "completed"

# In precedence order: a group of jobs takes the first of these states that any of its jobs has.
STATES = (RUNNING, FAILED, PENDING, COMPLETED)

# Job steps that trigger a state transition, mapped to the resulting state.
STATE_AFTER_STEP = {"start": RUNNING, "complete": COMPLETED, "fail": FAILED}

# Estimated durations are truncated to hundredths of an hour.
ESTIMATE_UNIT_SECONDS = 36

_STATE_ARRAY_SQL = "array(" + ", ".join(f"'{state}'" for state in STATES) + ")"
_MAX_TIMESTAMP_SQL = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def overall_state(state: str) -> Column:
    """Aggregate job states into a group state, which is ``completed`` only if every job is."""
    rank = f"min(array_position({_STATE_ARRAY_SQL}, {state}))"
    return F.expr(f"get({_STATE_ARRAY_SQL}, CAST({rank} AS int) - 1)")


def latest_state(step: str, order_by: str) -> Column:
    """Aggregate steps into the state set by the latest transition; null if there is none."""
    cases = (
        f"WHEN '{name}' THEN {STATES.index(new_state)}"
        for name, new_state in STATE_AFTER_STEP.items()
    )
    rank = f"CASE {step} {' '.join(cases)} END"
    return F.expr(
        f"get({_STATE_ARRAY_SQL}, max_by({rank}, IF({rank} IS NULL, NULL, {order_by})))"
    )


def job_rate(row_count: str, elapsed_s: str) -> Column:
    """Return rows per second, rounded half away from zero to two decimals; null if no time elapsed.

    Spark's decimal division rounds its result. Truncating the quotient to three decimals instead
    avoids double rounding.
    """
    thousandths = _truncated_division_sql(
        row_count, 10**9, f"CAST({elapsed_s} * 1000000 AS bigint)"
    )
    return F.expr(f"CAST({thousandths} * 0.001 AS decimal(28,2))")


def progress(row_count: str, total_rows: str) -> Column:
    """Return the fraction of rows copied, truncated to two decimals; null if the total is null or 0."""
    return F.expr(
        f"CAST({_truncated_division_sql(row_count, 100, total_rows)} * 0.01 AS decimal(22,2))"
    )


def estimated_seconds(total_rows: str, rate: str) -> Column:
    """Estimate the total load duration at the given rate; null if the rate is null or 0."""
    units = _truncated_division_sql(
        total_rows, 100, f"{rate} * {100 * ESTIMATE_UNIT_SECONDS}"
    )
    return F.expr(f"try_cast({units} * {ESTIMATE_UNIT_SECONDS} AS bigint)")


def estimated_finish(start: str, seconds: str) -> Column:
    """Add a whole number of ``seconds`` to ``start``; null if the result is after the year 9999."""
    max_seconds = f"CAST({_MAX_TIMESTAMP_SQL} - {start} AS decimal(20,6))"
    return F.expr(
        f"IF({seconds} <= {max_seconds}, {start} + CAST({seconds} AS interval second), NULL)"
    )


def _truncated_division_sql(count: str, factor: int, divisor: str) -> str:
    """Return SQL for truncated division of ``count * factor`` by an integer ``divisor``; null if it is 0.

    Falls back to slower decimal arithmetic only where the product would overflow 64 bits.
    """
    limit = (2**63 - 1) // factor
    divisor = f"nullif({divisor}, 0)"
    bigint_product = f"bigint({count}) * {factor}"
    decimal_product = f"CAST({count} AS decimal(19,0)) * {factor}"
    return f"""IF({count} BETWEEN {-limit} AND {limit}, {bigint_product} div {divisor},
        CAST(({decimal_product} - {decimal_product} % {divisor}) / {divisor} AS decimal(30,0)))"""
