"""Small edge-case tables using the schemas of the billing system and its database fleet.

All values are synthetic, and some strings are deliberately malformed. Each table is skewed, with
one hot key accounting for about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.queries.data import SCHEMAS

TABLE_SCHEMAS = {
    **SCHEMAS,
    "orders": "o_custkey bigint, o_orderkey bigint, o_clerk int, o_comment string",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_quantity double",
    "nation": "n_nationkey int, n_name string",
}

TEXT_VALUES = (
    *(
        None,
        "",
        " ",
        "NULL",
        "\\N",
        "plain",
        " padded ",
        "a,b",
        'say "x"',
        '"',
        '""',
        "back\\",
    ),
    *(
        "two\nlines",
        "cr\rlf\r\n",
        "\n",
        "tab\t",
        "#hash",
        "﻿mark",
        "é",
        "é",
        "🌿" * 30,
    ),
    *(
        "x" * 30 + "  ",
        "x" * 30 + "\xa0",
        "y" * 31,
        "z" * 200 + " ",
        "z" * 201,
        "long" * 5000,
    ),
)
DATE_VALUES = (
    *(
        None,
        "",
        "0000-00-00",
        "2024-02-29",
        "2023-02-29",
        "0001-01-01",
        "0000-01-01",
        "9999-12-31",
    ),
    *(
        "1582-10-10",
        " 2024-01-01",
        "2024-01-01\n",
        "2024-1-1",
        "2024-01-01T",
        "２０２４-01-01",
    ),
)
FLAG_VALUES = (
    None,
    "",
    "Y",
    "n",
    "TRU",
    " of\n",
    "\ton ",
    "o",
    "2",
    "1",
    "0",
    "fals",
    "yess",
    "\xa0y",
)
SCORE_VALUES = (
    None,
    0.5,
    1.5,
    -2.5,
    32767.49,
    32767.5,
    -32768.5,
    1e300,
    float("nan"),
    float("inf"),
)
CREDIT_LIMIT_VALUES = (
    None,
    "0",
    "0.005",
    "-0.005",
    "999999.994",
    "999999.995",
    "-5",
    "9999999999.9999",
)
JOB_STATES = (
    "running",
    "failed",
    "pending",
    "completed",
    "completed",
    "completed",
    "completed",
)
COMMIT_STEPS = (
    "start",
    "start",
    "count",
    "batch",
    "batch",
    "batch",
    "complete",
    "fail",
    "pause",
)
ROW_FILTERS = (
    None,
    "",
    "a > 0",
    "id % 2 = 0",
    "id % 2 = 0 AND a > 0 AND b",
    "Z",
    "é",
    "🌿",
    "Ａ",
)
DATA_TYPES = (None, "bigint", "integer", "boolean", "boolean", "text", "varchar(3)")
COLUMN_NAMES = ("id", "Id", "flag", "order", "a.b", "né")

# DST starts in New York an hour after this timestamp; the gap must not affect any result.
BEFORE_DST_TRANSITION = datetime(2024, 3, 10, 1)


def write_empty_tables(folder: Path) -> str:
    return _write_tables(folder, {name: [] for name in TABLE_SCHEMAS})


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    return _write_tables(
        folder,
        {
            **_generate_billing_tables(rng),
            **_catalog(rng),
            **_generate_history_tables(rng),
        },
    )


def _write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def _skewed_choice(rng: random.Random, hot_key: object, other_keys) -> object:
    return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)


def _shuffle_with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_billing_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def generate_arrival_time(fraction: float) -> datetime:
        days = int(fraction * 360) + choice((0, 0, 0, 0, 1, 100))
        return datetime(2024, 1, 1) + timedelta(
            days, microseconds=choice((0, 1, -1, 9_000_000_000))
        )

    def choose_parent_id(account_id: int) -> int | None:
        previous_id = max(account_id, 0) - 1
        return _skewed_choice(
            rng, 17, (None, account_id, 999, choice(account_ids), *[previous_id] * 9)
        )

    account_ids = [-(2**63), *range(-4, 110), 2**62]
    accounts = [
        (
            account_id,
            choose_parent_id(account_id),
            _skewed_choice(rng, 5, (None, *range(90))),
            choice((None, 1, 2, 40_000)),
            choice(TEXT_VALUES),
            choice((None, 0, 40, 41, 42, -32768, 32767, 32768, -32769)),
            choice(DATE_VALUES),
            choice(FLAG_VALUES),
            choice((None, 0, 1, -7)),
            _to_decimal(choice(CREDIT_LIMIT_VALUES)),
            choice(SCORE_VALUES),
            choice((None, {}, {"street": choice(TEXT_VALUES), "town": ""})),
            choice((None, [], [None], ["b", "a", "b"])),
            choice(TEXT_VALUES),
            generate_arrival_time(index / len(account_ids)),
        )
        for index, account_id in enumerate(account_ids)
    ]
    posting_ids = [
        -7,
        0,
        *sorted(rng.sample(range(1, 4000), 1200)),
        2**53 + 1,
        2**63 - 1,
    ]
    postings = [
        (
            posting_id,
            _skewed_choice(rng, 17, (None, 999, *account_ids[1:])),
            choice(DATE_VALUES),
            _to_decimal(choice((None, "0", "-0.01", "12.34", "999999999999.99"))),
            (
                32768
                if index > 400 and rng.random() < 0.004
                else choice((None, -32768, 0, 3))
            ),
            choice((None, "", "  ", "fee", "WIRE", " wire ", "card", "ÉCARD", "web\t")),
            choice((None, "Y", "y", "N")),
            choice(TEXT_VALUES[:-1]),
            generate_arrival_time(index / len(posting_ids)),
        )
        for index, posting_id in enumerate(posting_ids)
    ]
    logins = [
        (
            _skewed_choice(rng, None, (999, *account_ids)),
            choice((None, BEFORE_DST_TRANSITION + timedelta(minutes=90))),
            choice(TEXT_VALUES),
            choice((None, "ok", "OK", "denied")),
            choice((None, 1, 2)),
        )
        for _ in range(60)
    ]
    stale_accounts = [
        (
            row[0],
            choice((row[4], row[4], None, "é")),
            choice((row[9], row[9], None)),
            choice((row[3], 1)),
        )
        for row in rng.sample(accounts[:90], 60)
    ]
    return {
        "src_accounts": accounts,
        "src_postings": _shuffle_with_duplicates(rng, postings),
        "src_logins": _shuffle_with_duplicates(rng, logins),
        "dst_accounts": [*stale_accounts, (-99, "gone", None, None)],
        "orders": [(7, i, -i, None) for i in range(20)],
        "lineitem": [(i // 2, None, 1.5) for i in range(20)],
        "nation": [(0, "Nowhere")],
    }


def _catalog(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    table_names = [f"t{i}" for i in range(22)] + [
        "T1",
        "a b",
        "é",
        "é",
        "ledger_postings",
    ]
    rel_kinds = {"public": "rrrrrrvf", "Public": "r", "legacy": "fffv", "archive": "f"}
    qualified_names = [
        (db, schema, name)
        for db in (1, 2)
        for schema in rel_kinds
        for name in table_names
    ]
    tables = [
        (rel_id, *qualified_name, choice(rel_kinds[qualified_name[1]]))
        for rel_id, qualified_name in enumerate(
            rng.sample(qualified_names, 160), start=-3
        )
    ]
    rel_ids = [row[0] for row in tables] + [900, 901]
    columns = [
        (
            rel_id,
            choice((-1, ordinal, ordinal, ordinal, ordinal, 1)),
            name,
            choice(DATA_TYPES),
            choice((True, False)),
            rng.random() < 0.1,
            choice(
                (
                    None,
                    [],
                    [None],
                    ["KEY=true"],
                    ["x=1"],
                    [None, "key=true", "key=true"],
                )
            ),
            choice((None, None, "", "%s <> 0", "plain prose")),
        )
        for rel_id in rel_ids[5:]
        for ordinal, name in enumerate(rng.sample(COLUMN_NAMES, 4), start=1)
    ]
    base_table_ids = [row[0] for row in tables if row[4] == "r"]
    chain = rng.sample(base_table_ids, 16)
    fk_edges = [
        *zip(chain[:8], chain[1:8]),
        *zip(chain[8:], chain[9:]),
        *((chain[10], chain[8]), (chain[15], chain[13])),
        *(
            (choice(rel_ids), _skewed_choice(rng, chain[0], (None, *rel_ids)))
            for _ in range(70)
        ),
        *((rel_id, rel_id) for rel_id in base_table_ids[:3]),
    ]
    keys = [(child, "f", [1], parent) for child, parent in fk_edges + fk_edges[:5]]
    keys += [
        (
            choice(rel_ids),
            choice("ppu"),
            choice(([1], [2], [2, 2], [1, 2], [9], [])),
            choice((None, rel_ids[0])),
        )
        for _ in range(200)
    ]
    table_pairs = {
        (choice(rel_ids), _skewed_choice(rng, rel_ids[20], rel_ids)) for _ in range(150)
    }
    rules = [
        (
            *pair,
            choice((None, *COLUMN_NAMES)),
            Decimal(choice(("-1", "1", "1", "2.5"))),
            choice((-1, 0, 1, 1, 1, 2, 3, 4)),
            choice((True, False)),
            choice(ROW_FILTERS),
            choice((None, None, None, 0, 100, 100)),
        )
        for pair in sorted(table_pairs)
    ]
    return {
        "catalog_tables": tables,
        "catalog_columns": columns,
        "catalog_keys": [(key_id, *key) for key_id, key in enumerate(keys)],
        "copy_rules": rules,
    }


def _generate_history_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    duration_seconds = (
        None,
        "0",
        "0.000001",
        "0.5",
        "8",
        "8",
        "200",
        "3.141593",
        "99999999.999999",
    )
    cutoff = datetime(2024, 7, 1)
    creation_times = (
        None,
        cutoff,
        cutoff - timedelta(microseconds=1),
        BEFORE_DST_TRANSITION,
        datetime.max,
    )
    jobs = [
        (
            job_id,
            *_skewed_choice(
                rng,
                (3, 17),
                [(rng.randrange(60), _skewed_choice(rng, 17, range(-3, 157)))],
            ),
            choice((0, 0, 1, 2, 3, 5)),
            choice((-5, 0, 0, 0, 0, 0, 100, 100, 2000)),
            choice((0, 1, 29, 1000, 10**12)),
            choice((None, 0, 100, 3000, 10**13)),
            _to_decimal(choice(duration_seconds)),
            choice((None, BEFORE_DST_TRANSITION, datetime(9999, 12, 31, 23, 59, 24))),
            choice(JOB_STATES),
        )
        for job_id in range(-2, 400)
    ]
    tasks = [
        (
            job_id,
            1,
            2,
            choice((None, "id")),
            rng.random() < 0.3,
            choice(ROW_FILTERS),
            choice((None, 5, 100)),
        )
        for job_id in rng.sample(range(-2, 420), 380)
    ]
    commits = [
        (
            commit_id,
            _skewed_choice(rng, 7, range(360, 410)),
            choice(COMMIT_STEPS),
            BEFORE_DST_TRANSITION
            + timedelta(
                minutes=30 * (index // 8 + choice((0, 0, -3))),
                microseconds=choice((0, 0, 1)),
            ),
            choice((None, 0, 9, 10, 999, 1000, 10**15 - 1)),
            choice((None, -1, 5, 700)),
            _to_decimal(choice(duration_seconds)),
            choice((None, "unknown", "overflow", "Overflow", "")),
            choice(TEXT_VALUES[:5]),
        )
        for index, commit_id in enumerate(sorted(rng.sample(range(-50, 5000), 600)))
    ]
    return {
        "copy_stages": [
            (stage_id, choice(creation_times)) for stage_id in range(2, 64)
        ],
        "copy_jobs": jobs,
        "copy_tasks": tasks,
        "copy_commits": _shuffle_with_duplicates(rng, commits),
    }
