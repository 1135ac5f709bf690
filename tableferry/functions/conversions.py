"""SQL conversion templates and parsers for legacy boolean and date formats."""

from __future__ import annotations

import re
import string
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.names import quote

# Boolean literals accepted by a relational database, in lowercase.
TRUE_LITERALS = ("1", "on", "t", "tr", "tru", "true", "y", "ye", "yes")
FALSE_LITERALS = ("0", "of", "off", "f", "fa", "fal", "fals", "false", "n", "no")

# Spark's cast supports only some of these literals, so values are normalized first. Any other
# string is rewritten so that the cast rejects it. Numbers are true unless they are 0.
_FLAG_MATCH_SQL = r"string(flag) RLIKE r'(?i)\A[ \t\n\r]*({})[ \t\n\r]*\z'"
BOOLEAN_TEMPLATE = (
    "CAST(transform(array(%s), flag -> CASE"
    " WHEN typeof(flag) <> 'string' THEN string(boolean(flag))"
    f" WHEN {_FLAG_MATCH_SQL.format('|'.join(TRUE_LITERALS))} THEN 'true'"
    f" WHEN {_FLAG_MATCH_SQL.format('|'.join(FALSE_LITERALS))} THEN 'false'"
    " ELSE concat('no flag: ', string(flag)) END)[0] AS boolean)"
)

# The zero date maps to the epoch; any other value that is not a valid YYYY-MM-DD date becomes null.
LEGACY_DATE_TEMPLATE = (
    "CASE WHEN %I = '0000-00-00' THEN DATE '1970-01-01'"
    " WHEN length(%I) = 10 AND %I RLIKE '^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    " THEN try_cast(%I AS date) END"
)

_PLACEHOLDER_PATTERN = re.compile(r"%%|%(?:1\$)?[Is]")
_QUOTED_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`""", re.DOTALL
)
_TYPE_PATTERN = r"\w+(?: ?\([\d, ]+\))?"
_OUTER_CAST_PATTERNS = (
    re.compile(
        rf"(?is)\s*CAST\s*\((?P<value>(?P<inner>.*))\sAS\s+(?P<type>{_TYPE_PATTERN})\s*\)\s*"
    ),
    re.compile(
        rf"(?s)\s*(?P<value>%[Is]|\w*\((?P<inner>.*)\))::(?P<type>{_TYPE_PATTERN})\s*"
    ),
)


def render_template(template: str, col_name: str) -> str:
    """Render a SQL template, replacing ``%I`` and ``%s`` with the column and ``%%`` with ``%``."""
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: "%" if match[0] == "%%" else quote(col_name), template
    )


def parse_outer_cast(template: str) -> tuple[str, str] | None:
    """Return the operand and target type if the whole template is a single cast, otherwise None."""
    masked = _QUOTED_PATTERN.sub(lambda quoted: "?" * len(quoted[0]), template)
    for match in filter(
        None, (pattern.fullmatch(masked) for pattern in _OUTER_CAST_PATTERNS)
    ):
        paren_depths = accumulate(
            (char == "(") - (char == ")") for char in match["inner"] or ""
        )
        if min(paren_depths, default=0) >= 0:
            return template[slice(*match.span("value"))], match["type"]
    return None


def ascii_lower_sql(text_sql: str) -> str:
    """Return SQL that lowercases ASCII letters and leaves all other characters unchanged."""
    return (
        f"translate({text_sql}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


def text_to_boolean(text: Column) -> Column:
    """Parse a boolean literal, ignoring case and surrounding whitespace; null if it is invalid."""
    normalized = F.translate(
        F.btrim(text, F.lit(" \t\n\r")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(normalized.isin(*TRUE_LITERALS), True).when(
        normalized.isin(*FALSE_LITERALS), False
    )


def valid_boolean_condition(col_name: str) -> str:
    """Return a rule condition that keeps rows where the column is null or a valid boolean literal."""
    normalized_sql = ascii_lower_sql(f"btrim({quote(col_name)}, ' \\t\\n\\r')")
    literals_sql = ", ".join(
        f"'{literal}'" for literal in TRUE_LITERALS + FALSE_LITERALS
    )
    return f"{quote(col_name)} IS NULL OR {normalized_sql} IN ({literals_sql})"
