"""Find and remove passages that duplicate an earlier document, exactly or with small edits.

1. **Seed.** Use every word k-mer as a seed, with k small enough that at least one seed survives
   any allowed edits.
2. **Filter.** A passage retains a known fraction of its seeds, so it lies in a segment that is
   dense in seeds shared with other documents. All of the few documents containing a rare seed are
   known at this stage, and those that share too little to form a passage are dropped.
3. **Join.** Index each segment of frequent seeds by its rarest seeds, and match it only against
   the lowest ids indexed under them. A passage shared by a million documents therefore produces
   only a million document pairs. A source is skipped if its seeds are too few or too sparse, or if
   it lacks the words between them.
4. **Chain.** Chain each pair's shared seeds in order, with a penalty for each gap.
5. **Align.** Align the words around each chain, and keep alignments that meet the length and
   identity thresholds.

The first documents containing a seed may each match too little of a passage. The last three steps
are therefore repeated with more candidates until every segment is resolved or has none left.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tableferry.functions.names import column
from tableferry.llm import passage_tasks as tasks
from tableferry.llm.corpus import (
    id_as_bigint,
    bloom_filter_by_keys,
    select_id_and_text,
    valid_utf8_text,
)
from tableferry.llm.holders import find_candidate_sources
from tableferry.llm.likeness import MatchCriteria
from tableferry.llm.passage_tasks import PAIR_FIELDS
from tableferry.llm.shared_seeds import find_shared_seeds
from tableferry.llm.stretches import (
    REQUIREMENT_COLUMNS,
    UNRESOLVED_SEGMENT_SCHEMA,
    SEGMENT_SCHEMA,
    find_stretches,
    fitting_sources,
    still_open,
)
from tableferry.operators.skew import lookup_join, salted_join
from tableferry.paths import generate_unique_name
from tableferry.settings import SHUFFLE_PARTITIONS, by_default
from tableferry.workspace import read_saved_results, save, tidy, new_working_path

# Factor by which the number of candidate documents per seed grows with each search pass.
_GROWTH = 16
# Every step is materialized, so its shuffle files can be deleted without waiting for GC.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_STRETCH = ["doc_id", "stretch_no"]


def find_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    min_identity: float = 0.8,
    max_gap: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the passages in each ``doc_id`` that duplicate one in a lower ``source_doc_id``.

    Words are split on whitespace and compared case-insensitively. A passage spans the zero-based
    range ``[start_word, end_word)`` and has at least ``min_words`` words. Its ``identity``, defined
    as matching words / (matching words + ``n_edits``), is at least ``min_identity``, and it has at
    most ``max_gap`` consecutive edits. It ends where the alignment score peaks, so one or two
    matching words after the last edit are excluded. If several sources are found for the same
    words, the lowest id is reported. Passages fully covered by those of lower sources are omitted.

    Repeats within a single document are ignored. Null, empty or short texts and null ids produce no
    passages. Duplicate rows count once, other columns are ignored, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("a passage must have at least one word")
    if not 0 < min_identity <= 1 or max_gap < 0:
        raise ValueError(
            "the identity must be above 0 and at most 1, and the gap not negative"
        )
    likeness = MatchCriteria(min_words, min_identity, max_gap)
    corpus = select_id_and_text(docs, id_col, text_col).where("doc_id IS NOT NULL")
    output_path = str(new_working_path(docs.sparkSession, "passages"))
    with by_default(docs.sparkSession, _FREE_SHUFFLES), tidy():
        passages = _search_sources(corpus, _build_segments(corpus, likeness), likeness)
        by_document = passages.repartition("doc_id").sortWithinPartitions("doc_id")
        by_document.mapInArrow(tasks.telling_passages, passages.schema).write.parquet(
            output_path
        )
    return docs.sparkSession.read.schema(passages.schema).parquet(output_path)


def remove_repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **search_options
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, keeping all rows and columns.

    The first occurrence of each passage is kept. Texts without repeated passages, including nulls,
    are unchanged, and a fully duplicated text becomes empty.
    """
    join_key = generate_unique_name("id")
    spans_col = generate_unique_name("spans")
    passages = find_repeated_passages(
        docs, id_col=id_col, text_col=text_col, **search_options
    )
    spans_by_doc = passages.groupBy(F.col("doc_id").alias(join_key)).agg(
        F.expr("collect_set(array(start_word, end_word))").alias(spans_col)
    )
    joined = lookup_join(
        docs.withColumn(join_key, id_as_bigint(id_col)), spans_by_doc, [join_key]
    )
    affected_text = F.when(F.col(spans_col).isNotNull(), valid_utf8_text(text_col))
    remove_spans = F.arrow_udf(tasks.cut_texts, "string")
    cleaned_text = F.coalesce(remove_spans(affected_text, spans_col), column(text_col))
    return joined.select(
        [
            cleaned_text.alias(name) if name == text_col else column(name)
            for name in docs.columns
        ]
    )


def _build_segments(corpus: DataFrame, likeness: MatchCriteria) -> DataFrame:
    """Build candidate segments with their unresolved spans and the keys to look up sources."""
    shared_seeds = find_shared_seeds(corpus, likeness.seed_words)
    segments = shared_seeds.mapInArrow(
        partial(find_stretches, likeness), from_arrow_schema(SEGMENT_SCHEMA)
    )
    return save(segments).rows


def _search_sources(
    corpus: DataFrame, segments: DataFrame, likeness: MatchCriteria
) -> DataFrame:
    """Compare each segment's document with more sources per pass while it remains unresolved."""
    source_seeds = segments.where("stretch_no = 0").selectExpr(
        "doc_id AS source_doc_id", "held"
    )
    span_cols = "start_word", "end_word"
    seed_index = segments.selectExpr(
        "doc_id AS holder", "explode(seeds) AS seed", *span_cols
    )
    encoded_docs = _encode_documents(corpus, segments)
    initial = segments.selectExpr(
        "*", "CAST(NULL AS array<array<bigint>>) AS explained"
    )
    compared = [
        save(
            _build_candidate_pairs(
                initial, "first_sources", source_seeds, likeness
            ).distinct()
        )
    ]
    matches = [save(_compare(compared[0].rows, encoded_docs, likeness, None))]
    pending = initial.where("size(open_spans) > 0 AND size(sources) + size(seeds) > 0")
    unresolved = save(_update_unresolved_segments(pending, matches[0].rows, likeness))
    max_sources = _GROWTH
    while unresolved.n_rows:
        query_segments = unresolved.rows.where("size(seeds) > 0")
        if max_sources == _GROWTH:
            seeds = query_segments.select(F.explode("seeds")).distinct()
            seed_index = save(bloom_filter_by_keys(seed_index, "seed", seeds)).rows
        candidates = save(
            find_candidate_sources(
                query_segments, seed_index, encoded_docs, max_sources, likeness
            ),
            n_with_more=F.expr("count_if(source_doc_id IS NULL)"),
        )
        pairs = candidates.rows.where("source_doc_id IS NOT NULL").select(*PAIR_FIELDS)
        if max_sources == _GROWTH:
            pairs = pairs.union(
                _build_candidate_pairs(
                    unresolved.rows, "sources", source_seeds, likeness
                )
            )
        compared.append(
            save(
                pairs.distinct().join(
                    read_saved_results(compared), [*PAIR_FIELDS], "left_anti"
                )
            )
        )
        if compared[-1].n_rows:
            matches.append(
                save(
                    _compare(
                        compared[-1].rows,
                        encoded_docs,
                        likeness,
                        read_saved_results(matches),
                    )
                )
            )
        if not candidates.metrics["n_with_more"]:
            break
        pending = query_segments.join(
            candidates.rows.where("source_doc_id IS NULL"), _STRETCH, "left_semi"
        )
        if compared[-1].n_rows and matches[-1].n_rows:
            pending = _update_unresolved_segments(pending, matches[-1].rows, likeness)
        unresolved = save(pending)
        max_sources = max_sources * _GROWTH
    return read_saved_results(matches)


def _encode_documents(corpus: DataFrame, segments: DataFrame) -> DataFrame:
    """Encode the words of each document whose seeds could form a passage, once for all passes."""
    doc_ids = segments.where("stretch_no = 0").select("doc_id")
    candidate_docs = bloom_filter_by_keys(corpus, "doc_id", doc_ids)
    codes = F.arrow_udf(tasks.word_codes, "binary")("text")
    return save(
        candidate_docs.select(F.col("doc_id").alias("holder"), codes.alias("codes"))
    ).rows


def _build_candidate_pairs(
    segments: DataFrame, sources_col: str, held: DataFrame, likeness: MatchCriteria
) -> DataFrame:
    """Pair each document with the sources in ``sources_col`` whose seeds could add new matches."""
    renamed = segments.withColumnRenamed(sources_col, "tried")
    has_requirements = F.expr("n_wanted > 0 OR size(known_places) > 0")
    segments_to_check = renamed.where(has_requirements).where("size(tried) > 0")
    candidates = segments_to_check.withColumn(
        "wanted", F.array_distinct("wanted")
    ).selectExpr(*_STRETCH, "explode(tried) AS source_doc_id", "wanted", "n_wanted")
    # With a separate filter condition, Spark would evaluate the intersection twice.
    overlap_expr = (
        "filter(array(array_intersect(held, wanted)), own -> size(own) >= n_wanted)"
    )
    overlapping = (
        salted_join(candidates, held.hint("merge"), ["source_doc_id"], "inner")
        .where("size(held) >= n_wanted")
        .selectExpr(*_STRETCH, "source_doc_id", f"explode({overlap_expr}) AS codes")
    )
    eligible_pairs = (
        segments_to_check.selectExpr(*_STRETCH, "wanted AS codes", *REQUIREMENT_COLUMNS)
        .unionByName(overlapping, allowMissingColumns=True)
        .repartition(*_STRETCH)
        .sortWithinPartitions(*_STRETCH, F.asc_nulls_first("source_doc_id"))
        .mapInArrow(
            partial(fitting_sources, likeness), "doc_id bigint, source_doc_id bigint"
        )
    )
    return eligible_pairs.union(
        renamed.where(~has_requirements).select("doc_id", F.explode("tried"))
    )


def _compare(
    pairs: DataFrame, coded: DataFrame, likeness: MatchCriteria, known: DataFrame | None
) -> DataFrame:
    """Find each pair's passages, using one join that fetches a target text once for all its pairs.

    A pair is not aligned if it cannot add anything to the ``known`` passages of lower sources.
    """
    targets = pairs.selectExpr("doc_id", "doc_id AS holder").distinct()
    inputs = targets.union(pairs.select(*PAIR_FIELDS))
    paired_docs = bloom_filter_by_keys(
        coded, "holder", pairs.select(F.explode(F.array(*PAIR_FIELDS)))
    )
    inputs = salted_join(inputs, paired_docs.hint("merge"), ["holder"], "inner")
    inputs = inputs.select("doc_id", "holder", "codes")
    if known is not None:
        spans = known.selectExpr(
            "doc_id", "source_doc_id AS holder", "start_word", "end_word"
        )
        inputs = inputs.unionByName(spans, allowMissingColumns=True)
    return (
        # Alignment costs far more per byte than Spark assumes when coalescing small partitions.
        inputs.repartition(SHUFFLE_PARTITIONS.of(pairs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", F.expr("holder <> doc_id"), "holder", "codes")
        .mapInArrow(
            partial(tasks.compare_texts, likeness),
            from_arrow_schema(tasks.PASSAGE_SCHEMA),
        )
    )


def _update_unresolved_segments(
    segments: DataFrame, new_matches: DataFrame, likeness: MatchCriteria
) -> DataFrame:
    """Append ``new_matches`` to the ``explained`` column and keep only unresolved segments."""
    new_spans = F.expr(
        "collect_set(array(source_doc_id, start_word, end_word)) AS newly"
    )
    updated = lookup_join(
        segments, new_matches.groupBy("doc_id").agg(new_spans), ["doc_id"]
    )
    updated = updated.selectExpr(
        *SEGMENT_SCHEMA.names,
        "coalesce(concat(explained, newly), explained, newly) AS explained",
    )
    filter_unresolved = partial(still_open, likeness.seed_words)
    # Most segments are covered by a single passage, which can be checked without a Python UDF.
    covers_expr = "span -> span[1] <= open_spans[0][0] AND span[2] >= element_at(open_spans, -1)[1]"
    updated = updated.where(
        f"explained IS NULL OR NOT exists(explained, {covers_expr})"
    )
    return updated.mapInArrow(
        filter_unresolved, from_arrow_schema(UNRESOLVED_SEGMENT_SCHEMA)
    )
