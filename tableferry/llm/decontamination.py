"""Find benchmark items inside documents by a size-partitioned MinHash containment search.

An item's containment in a document is the share of its distinct word shingles that the document
has too. Their Jaccard similarity vanishes as the document grows, so MinHash signatures of one fixed
length would miss exactly these matches. Instead, items are partitioned by size into powers of two,
and each partition sets its own search:

- An item's signature is its ``k`` lowest shingle hashes, with ``k`` just above the number of
  shingles that the partition's largest item may lack. A true match must share the rest of it.
- A document's signature is its lowest hashes up to the highest signature value of the partitions
  that it is large enough to contain, so it grows with the document.

No match is lost. Pairs whose signatures agree often enough are verified on the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tableferry.functions.names import column
from tableferry.llm.corpus import (
    join_by_id,
    select_id_and_text,
    valid_utf8_text,
    anti_join_ids,
)
from tableferry.operators.frames import union_all
from tableferry.operators.skew import skew_join
from tableferry.workspace import save

_WORDS_SQL = r"regexp_extract_all(lower(text), r'[\p{L}\p{M}\p{N}]+', 0)"
# A candidate shares at least this many signature values, so one common phrase does not make one.
_MIN_SIGNATURE_MATCHES = 2
# A document is cut into shingles once for up to so many of its candidates.
_ITEMS_PER_BUCKET = 256


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every ``doc_id`` and ``item_id`` whose ``containment`` is at least ``threshold``.

    That is ``n_shared`` of the item's ``n_shingles``. Words are runs of letters and digits, in
    either case. An item shorter than a shingle must occur as a whole, and null or wordless texts
    match nothing. Documents with a null id are not searched. A pair is reported once, with its best
    containment if an id is repeated. Other columns are ignored, and an empty table gives no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    named = items.select(
        column(item_id_col).alias("item_id"),
        valid_utf8_text(item_text_col).alias("text"),
    )
    worded = named.selectExpr("item_id", f"{_WORDS_SQL} AS item_words").distinct()
    known = save(worded.withColumn("item_no", F.monotonically_increasing_id())).rows
    known = known.withColumn(
        "width", F.least(F.size("item_words"), F.lit(shingle_words))
    )
    index = save(_item_signatures(known.filter("width > 0"), threshold)).rows
    # At most one row per shingle width and power of two.
    partitions = (
        index.groupBy("width", "size_class")
        .agg(F.min("n_needed").alias("n_needed"), F.max("value").alias("ceiling"))
        .collect()
    )

    corpus = select_id_and_text(docs, id_col, text_col).filter("doc_id IS NOT NULL")
    signatures = union_all(
        _document_signatures(
            corpus, width, [each for each in partitions if each.width == width]
        )
        for width in sorted({each.width for each in partitions} or {shingle_words})
    )
    candidates = (
        skew_join(
            signatures,
            index.select("value", "item_no", "n_to_agree"),
            ["value"],
            "inner",
        )
        .groupBy("doc_id", "item_no", "n_to_agree")
        .agg(F.size(F.collect_set("value")).alias("n_agreeing"))
        .filter("n_agreeing >= n_to_agree")
        .select("doc_id", "item_no")
    )
    bundles = (
        skew_join(save(candidates).rows, known, ["item_no"], "inner")
        .groupBy(
            "doc_id", "width", F.expr(f"item_no div {_ITEMS_PER_BUCKET} AS bundle_no")
        )
        .agg(F.expr("collect_list(struct(item_id, item_words)) AS items"))
    )
    return _verify_candidates(join_by_id(corpus, bundles), threshold)


def decontaminate(
    docs: DataFrame, items: DataFrame, *, id_col: str = "doc_id", **search
) -> DataFrame:
    """``docs``, with all their columns, less the ids that :func:`find_contamination` reports."""
    return anti_join_ids(
        docs, id_col, find_contamination(docs, items, id_col=id_col, **search)
    )


def _shingles_sql(words: str) -> str:
    """SQL for the distinct runs of ``width`` of these words, each joined by spaces."""
    starts = f"sequence(1, greatest(size({words}) - width + 1, 1))"
    return f"array_distinct(transform({starts}, i -> array_join(slice({words}, i, width), ' ')))"


def _min_shared_shingles(n_shingles: Column, threshold: float) -> Column:
    """How many of so many shingles make a match. The margin keeps 0.8 of 15 from rounding to 13."""
    return F.greatest(F.ceil(n_shingles * threshold - 1e-9), F.lit(1)).cast("int")


def _item_signatures(items: DataFrame, threshold: float) -> DataFrame:
    """One row per item and signature ``value``, with how many of those a match must have."""
    hashes = f"array_sort(transform({_shingles_sql('item_words')}, shingle -> xxhash64(shingle)))"
    hashed = items.selectExpr("item_no", "width", f"{hashes} AS hashes")
    size = F.size("hashes")
    size_class = F.ceil(F.log2(size))
    largest = F.pow(2, size_class).cast("int")
    length = F.least(
        largest - _min_shared_shingles(largest, threshold) + _MIN_SIGNATURE_MATCHES,
        size,
    )
    return hashed.select(
        "item_no",
        "width",
        size_class.alias("size_class"),
        _min_shared_shingles(size, threshold).alias("n_needed"),
        (length - (size - _min_shared_shingles(size, threshold))).alias("n_to_agree"),
        F.explode(F.slice("hashes", 1, length)).alias("value"),
    )


def _document_signatures(
    corpus: DataFrame, width: int, partitions: Sequence[Row]
) -> DataFrame:
    """One row per document and signature ``value``, for the partitions of one shingle width."""
    n_shingles = F.size("words") - width + 1
    ceilings = (
        F.when(n_shingles >= each.n_needed, each.ceiling) for each in partitions
    )
    ceiling = F.array_max(F.array(*ceilings, F.lit(None).cast("bigint")))
    worded = corpus.selectExpr("doc_id", f"{_WORDS_SQL} AS words").withColumn(
        "ceiling", ceiling
    )
    # Unlike a lambda over the words, a generator keeps the hashing inside generated code.
    starts = F.when(n_shingles > 0, F.sequence(F.lit(0), n_shingles - 1))
    shingle = F.concat_ws(
        " ", *(F.expr(f"words[start + {shift}]") for shift in range(width))
    )
    return (
        worded.withColumn("start", F.explode(starts))
        .select("doc_id", "ceiling", F.xxhash64(shingle).alias("value"))
        .filter("value <= ceiling")
        .drop("ceiling")
    )


def _verify_candidates(suspects: DataFrame, threshold: float) -> DataFrame:
    """Count the shingles that each of a document's ``items`` shares with it."""
    shingled = (
        f"struct(item.item_id AS item_id, {_shingles_sql('item.item_words')} AS wanted)"
    )
    counted = """struct(item.item_id AS item_id, size(item.wanted) AS n_shingles,
        size(array_intersect(held, item.wanted)) AS n_shared)"""
    held = f"array_intersect({_shingles_sql('words')}, flatten(items.wanted))"
    measured = (
        suspects.withColumn("words", F.expr(_WORDS_SQL))
        .withColumn("items", F.expr(f"transform(items, item -> {shingled})"))
        # Passing through a generator keeps this from being worked out again for every item.
        .withColumn("held", F.expr(f"explode(array({held}))"))
        .selectExpr("doc_id", f"inline(transform(items, item -> {counted}))")
    )
    best = "max(struct(n_shared / n_shingles AS containment, n_shared, n_shingles)) AS best"
    return (
        measured.groupBy("doc_id", "item_id")
        .agg(F.expr(best))
        .select("doc_id", "item_id", "best.*")
        .filter(
            F.col("n_shared") >= _min_shared_shingles(F.col("n_shingles"), threshold)
        )
    )
