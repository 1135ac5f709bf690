"""Helpers for selecting operator input columns from a corpus and joining or filtering it by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import column
from tableferry.operators.skew import fits_broadcast, salted_join
from tableferry.paths import generate_unique_name
from tableferry.workspace import Saved, save

# Bloom filter sizing in 64-bit words: about 1% false positives until the size cap is reached.
_IDS_PER_FILTER_WORD = 4
_MOST_FILTER_WORDS = 1 << 21


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def valid_utf8_text(name: str) -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 with U+FFFD so tasks can decode it."""
    return F.make_valid_utf8(text_or_empty(name))


def id_as_bigint(name: str) -> Column:
    return column(name).cast("bigint")


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's columns."""
    return docs.select(
        id_as_bigint(id_col).alias("doc_id"), valid_utf8_text(text_col).alias("text")
    )


def join_by_id(docs: DataFrame, table: DataFrame) -> DataFrame:
    """Inner join on ``doc_id``, using a Bloom filter to avoid shuffling most unmatched texts."""
    saved_table = save(table)
    candidates, _ = _split_by_bloom_filter(docs, "doc_id", saved_table)
    return salted_join(candidates, saved_table.rows.hint("merge"), ["doc_id"], "inner")


def semi_join_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id is in ``ids.doc_id``."""
    return _filter_by_ids(docs, id_col, ids, "left_semi")


def anti_join_ids(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id is null or not in ``ids.doc_id``."""
    return _filter_by_ids(docs, id_col, ids, "left_anti")


def bloom_filter_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Keep rows whose bigint ``key`` is in ``keys``, plus false positives, without shuffling them."""
    return _split_by_bloom_filter(rows, key, save(keys.toDF("doc_id")))[0]


def _filter_by_ids(docs: DataFrame, id_col: str, ids: DataFrame, how: str) -> DataFrame:
    key = generate_unique_name("id")
    saved_ids = save(ids.select("doc_id"))
    keyed_docs = docs.withColumn(key, id_as_bigint(id_col))
    lookup_ids = saved_ids.rows.toDF(key)
    if fits_broadcast(lookup_ids):
        return keyed_docs.join(F.broadcast(lookup_ids), key, how).drop(key)
    candidates, unmatched = _split_by_bloom_filter(keyed_docs, key, saved_ids)
    joined = salted_join(candidates, lookup_ids, [key], how)
    return (joined.unionByName(unmatched) if how == "left_anti" else joined).drop(key)


def _split_by_bloom_filter(
    rows: DataFrame, key: str, saved_ids: Saved
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for the saved ``doc_id`` values.

    Rows are tested map-side against a blocked Bloom filter of bounded size.
    """
    if saved_ids.n_rows > 32 * _MOST_FILTER_WORDS:
        return rows, rows.limit(0)
    n_words = min(saved_ids.n_rows // _IDS_PER_FILTER_WORD + 1, _MOST_FILTER_WORDS)
    index_col = generate_unique_name("word_no")
    word_col = generate_unique_name("word")

    def word_index(name: str) -> Column:
        return F.expr(f"shiftrightunsigned(xxhash64({name}), 18) % {n_words}")

    def bitmask_sql(name: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(xxhash64({name}) >> {shift} & 63))"
            for shift in (0, 6, 12)
        )

    bloom_filter = saved_ids.rows.groupBy(word_index("doc_id").alias(index_col)).agg(
        F.expr(f"bit_or({bitmask_sql('doc_id')}) AS {word_col}")
    )
    joined = rows.join(
        F.broadcast(bloom_filter), word_index(key) == F.col(index_col), "left"
    )
    is_unmatched = F.expr(f"(({bitmask_sql(key)}) & ~nvl({word_col}, 0)) <> 0")
    candidates = joined.filter(~is_unmatched)
    unmatched = joined.filter(is_unmatched)
    return candidates.drop(index_col, word_col), unmatched.drop(index_col, word_col)
