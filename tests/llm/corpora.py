"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.operators.frames import create_literal_df
from tests.workbench import get_query_plan

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu an er in on ür é".split()

# Names that the operators use for their output and temporary columns.
CONFLICTING_COLUMN_NAMES = """fingerprint component_id score words value key position rank block item_id count label
    seed start kind content payload part mask draw lane""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "one two",
    "İ ΣΑΣ ß 🌿 é x\x00y",
    "again " * 300,
]


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_word_edits(text: str, interval: int) -> str:
    """Edit one in every ``interval`` words, cycling through substitution, deletion and insertion."""
    words = text.split()
    for edit_index, word_index in enumerate(range(interval // 2, len(words), interval)):
        words[word_index] = ("changed", "", f"{words[word_index]} added")[
            edit_index % 3
        ]
    return " ".join(filter(None, words))


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    return create_literal_df(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def uses_python_execution(df: DataFrame) -> bool:
    return any(
        node in get_query_plan(df)
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
