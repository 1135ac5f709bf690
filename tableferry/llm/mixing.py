"""Interleave sources to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into blocks, and one block is scheduled per time slot.
Block ``k`` of a source with share ``w`` is released at ``floor(k / w)`` and due by
``ceil((k + 1) / w)``. Every slot goes to the released block with the earliest deadline, so after
any ``t`` slots a source that is not exhausted is less than one block away from ``w * t``.

With integer weights the schedule is periodic, and the period is their sum. Only one period is
computed slot by slot; the slot of every block in the corpus follows from arithmetic and a join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns
from tableferry.llm.corpus import id_as_bigint
from tableferry.operators.numbering import with_group_row_index
from tableferry.operators.ranges import with_bucket_index
from tableferry.operators.skew import estimate_quantiles, skew_join
from tableferry.settings import GROUP_ROWS, SHUFFLE_PARTITIONS
from tableferry.workspace import save

Weights = Mapping[str | None, float]

# Maximum period length and source count. These bound the size of the broadcast schedule.
MOST_SLOTS, MOST_SOURCES = 10_000, 2_000
# Split the mix into more ranges than there are tasks so that the load can be balanced.
_RANGES_PER_TASK = 4


def compute_temperature_weights(
    docs: DataFrame, temperature: float = 2.0, *, source_col: str = "source"
) -> dict[str | None, int]:
    """Return weights proportional to each source's row count raised to ``1 / temperature``.

    A temperature above 1 keeps a large source from dominating the mix. Every source present,
    including null, gets an integer weight of at least 1.
    """
    counts = docs.groupBy(column(source_col).cast("string").alias("source")).count()
    raw_weights = {
        name: n ** (1 / temperature) for name, n in counts.take(MOST_SOURCES + 1)
    }
    _check_source_count(raw_weights)
    n_slots = min(50 * len(raw_weights), MOST_SLOTS - MOST_SOURCES)
    total = math.fsum(raw_weights.values())
    return {
        name: max(round(n_slots * weight / total), 1)
        for name, weight in raw_weights.items()
    }


def build_mixing_schedule(
    docs: DataFrame,
    weights: Weights,
    *,
    block_docs: int = 8,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Assign each ``doc_id`` and ``source`` a ``position`` in the mix, consecutive from 0.

    A document's ``block`` gets a ``slot`` with ``release <= slot < deadline``. An exhausted source
    leaves its slots unused, so the others continue in proportion and no document is dropped or
    duplicated. ``coverage`` is the fraction of the target weight still available at that slot:
    where it is 1, each source has its ``target_share`` of the mix.

    Sources without a positive weight are excluded; the null source uses the weight keyed by
    ``None``. Rows are deduplicated on id and source, including null ids. Deadline ties are broken
    by source name. Text and other columns are not read, and empty input yields empty output.
    """
    schedule = _PeriodicSchedule(docs.sparkSession, weights, block_docs)
    scheduled = schedule.enqueue(
        docs.select(_shuffle_key_columns(id_col, source_col, seed))
    )
    projected = scheduled.select(
        "doc_id", "source", "share", "block", "slot", "place", "coverage"
    )
    return with_group_row_index(
        projected, "position", by=[], order=["place"]
    ).selectExpr(
        "doc_id",
        "source",
        f"share / {schedule.period} AS target_share",
        "block",
        f"{_release_slot_sql('block', 'share', schedule.period)} AS release",
        f"{_deadline_slot_sql('block', 'share', schedule.period)} AS deadline",
        "slot",
        "position",
        "coverage",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    least_coverage: float = 0.0,
    block_docs: int = 8,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return ``docs``, with all columns, in the order given by :func:`build_mixing_schedule`.

    The mix ends when coverage falls below ``least_coverage``: 1 stops as soon as any source is
    exhausted, and 0 only when all are. Duplicate rows are kept and stay adjacent.

    The schedule has one row per document, so joining it would shuffle all texts again. Instead,
    each row looks up the range of the mix that contains its shuffle key and is ranked within it.
    """
    schedule = _PeriodicSchedule(docs.sparkSession, weights, block_docs)
    keyed_docs = docs.select(
        *_shuffle_key_columns(id_col, source_col, seed),
        F.struct(*columns(docs.columns)).alias("row"),
    )
    n_ranges = _RANGES_PER_TASK * SHUFFLE_PARTITIONS.of(docs.sparkSession)
    scheduled = schedule.enqueue(keyed_docs).filter(F.col("coverage") >= least_coverage)
    # Unlike a random salt, the partition id stays the same when a task is retried.
    salt = F.when(F.col("is_heavy"), F.spark_partition_id())
    rank_window = Window.partitionBy("stretch", "salt", "lane").orderBy(
        "draw", "doc_id"
    )
    ranked = (
        _join_range_bounds(
            keyed_docs, _compute_range_bounds(scheduled, n_ranges), n_ranges
        )
        .withColumn("salt", salt)
        .select(
            "stretch", "salt", "lane", "share", "first_rank", "draw", "doc_id", "row"
        )
        .repartitionByRange("stretch", "salt")
        .withColumn("rank", F.col("first_rank") + F.dense_rank().over(rank_window) - 1)
    )
    return schedule.with_slot(ranked).sortWithinPartitions("place").select("row.*")


class _PeriodicSchedule:
    """One period of the schedule, from which every document's slot is derived."""

    def __init__(self, spark: SparkSession, weights: Weights, block_docs: int):
        if block_docs < 1:
            raise ValueError("a block must hold at least one document")
        shares = _to_integer_shares(weights)
        self.period = max(sum(shares.values()), 1)
        self._block_docs = block_docs
        self._lanes = F.broadcast(_lanes(spark, shares))
        self._turns = F.broadcast(_schedule_period(spark, list(shares.values())))

    def enqueue(self, keyed_docs: DataFrame) -> DataFrame:
        """Return one row per document with its ``n_rows``, ``rank`` within its source and slot."""
        deduplicated = keyed_docs.groupBy("doc_id", "source", "draw").agg(
            F.count("*").alias("n_rows")
        )
        weighted = deduplicated.join(self._lanes, F.expr("source <=> name")).drop(
            "name"
        )
        ranked = with_group_row_index(
            weighted, "rank", by=["lane"], order=["draw", "doc_id"]
        )
        next_block_rank = F.expr(f"max(rank) + {self._block_docs} AS rank")
        source_ends = self.with_slot(
            ranked.groupBy("lane", "share").agg(next_block_rank)
        ).collect()
        source_ends_sql = ", ".join(
            f"struct({end.slot}L, {end.share})" for end in source_ends
        )
        active_weight_sql = (
            f"aggregate(CAST(array({source_ends_sql}) AS array<struct<until: bigint, weight: int>>), 0,"
            " (total, each) -> total + IF(slot < each.until, each.weight, 0))"
        )
        return self.with_slot(ranked).withColumn(
            "coverage", F.expr(f"{active_weight_sql} / {self.period}")
        )

    def with_slot(self, ranked: DataFrame) -> DataFrame:
        """Add the ``block`` and ``slot`` of each ``rank``, and the global sort key ``place``."""
        block_size = self._block_docs
        return (
            ranked.withColumn("block", F.expr(f"rank div {block_size}"))
            .withColumn("turn", F.expr("block % share"))
            .join(self._turns, ["lane", "turn"])
            .withColumn("slot", F.expr(f"block div share * {self.period} + slot"))
            .withColumn("place", F.expr(f"slot * {block_size} + rank % {block_size}"))
        )


def _shuffle_key_columns(id_col: str, source_col: str, seed: int) -> list[Column]:
    """Return the document key columns and ``draw``, the hash that shuffles each source."""
    return [
        id_as_bigint(id_col).alias("doc_id"),
        column(source_col).cast("string").alias("source"),
        F.xxhash64(F.lit(seed), id_as_bigint(id_col)).alias("draw"),
    ]


def _compute_range_bounds(scheduled: DataFrame, n_ranges: int) -> DataFrame:
    """Return the ``lowest`` and ``highest`` shuffle key per source and range (``stretch``) of the mix.

    A document with too many duplicate rows for one task gets its own range, flagged ``is_heavy``.
    There are fewer than ``n_ranges`` such documents.
    """
    _, (quantiles,) = estimate_quantiles(scheduled, ["place"], n_ranges)
    n_rows = scheduled.agg(F.sum("n_rows")).first()[0] or 0
    is_heavy = F.col("n_rows") > max(
        GROUP_ROWS.of(scheduled.sparkSession), n_rows // n_ranges
    )
    heavy_keys = [
        sort_key for (sort_key,) in scheduled.filter(is_heavy).select("place").collect()
    ]
    upper_bounds = sorted(
        {*quantiles, *heavy_keys, *(sort_key - 1 for sort_key in heavy_keys)}
    )
    return (
        with_bucket_index(scheduled, "stretch", "place", upper_bounds)
        .groupBy("stretch", "source", "lane", "share")
        .agg(
            F.expr("min(struct(draw, doc_id)) AS lowest"),
            F.expr("max(struct(draw, doc_id)) AS highest"),
            F.min("rank").alias("first_rank"),
            F.bool_or(is_heavy).alias("is_heavy"),
        )
    )


def _join_range_bounds(
    keyed_docs: DataFrame, range_bounds: DataFrame, n_ranges: int
) -> DataFrame:
    """Range-join on ``draw``, binned by its leading bits so each row is compared with few ranges."""
    shift = 64 - n_ranges.bit_length()
    bins_sql = f"explode(sequence(lowest.draw >> {shift}, highest.draw >> {shift}))"
    # Wrapping the key in a struct makes the join null-safe for the null source.
    join_key = F.struct("source", "bin")
    binned_bounds = range_bounds.withColumn("bin", F.expr(bins_sql)).withColumn(
        "cell", join_key
    )
    binned_docs = keyed_docs.withColumn("bin", F.expr(f"draw >> {shift}")).withColumn(
        "cell", join_key
    )
    joined = skew_join(
        binned_docs, save(binned_bounds.drop("source", "bin")).rows, ["cell"], "inner"
    )
    return joined.filter("struct(draw, doc_id) BETWEEN lowest AND highest")


def _release_slot_sql(block: str, share: str, period: int) -> str:
    return f"({block} * {period}) div {share}"


def _deadline_slot_sql(block: str, share: str, period: int) -> str:
    return f"(({block} + 1) * {period} + {share} - 1) div {share}"


def _check_source_count(sources: Mapping) -> None:
    if len(sources) > MOST_SOURCES:
        raise ValueError(
            f"at most {MOST_SOURCES} sources can be mixed; group them first"
        )


def _to_integer_shares(weights: Weights) -> dict[str | None, int]:
    """Reduce the positive weights to the smallest integers with the same ratio, sorted by name."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    names = sorted(
        filter(weights.get, weights), key=lambda name: (name is not None, name)
    )
    ratios = {name: Fraction(weights[name]).limit_denominator() for name in names}
    _check_source_count(ratios)
    common_divisor = Fraction(
        math.gcd(*(ratio.numerator for ratio in ratios.values())),
        math.lcm(*(ratio.denominator for ratio in ratios.values())),
    )
    if not all(ratios.values()) or sum(ratios.values()) > MOST_SLOTS * common_divisor:
        raise ValueError(
            f"round the weights to whole numbers that sum to at most {MOST_SLOTS}"
        )
    return {name: int(ratio / common_divisor) for name, ratio in ratios.items()}


def _lanes(spark: SparkSession, shares: Mapping[str | None, int]) -> DataFrame:
    """Build a lookup table of each source's index (``lane``), ``name`` and ``share``."""
    entries = F.array(
        *(F.struct(F.lit(name), F.lit(share)) for name, share in shares.items())
    )
    typed_entries = entries.cast("array<struct<name: string, share: int>>")
    return (
        spark.range(1)
        .select(F.posexplode(typed_entries))
        .selectExpr("pos AS lane", "col.*")
    )


def _schedule_period(spark: SparkSession, shares: list[int]) -> DataFrame:
    """Schedule one period earliest-deadline-first, returning a ``slot`` per ``lane`` and ``turn``."""
    period = sum(shares)
    earliest_deadline_sql = f"""array_min(transform(state.served, (turn, lane) ->
        IF({_release_slot_sql("turn", "shares[lane]", period)} <= size(state.chosen),
           struct({_deadline_slot_sql("turn", "shares[lane]", period)} AS due, lane AS lane, turn AS turn),
           NULL)))"""
    updated_counts_sql = (
        "transform(state.served, (turns, lane) -> turns + int(lane = winner.lane))"
    )
    schedule_sql = f"""aggregate(
        array_repeat(0, {period}),
        struct(
            array_repeat(0, size(shares)) AS served,
            CAST(array() AS array<struct<due: bigint, lane: int, turn: int>>) AS chosen),
        (state, tick) -> transform(array({earliest_deadline_sql}), winner ->
            struct({updated_counts_sql} AS served, array_append(state.chosen, winner) AS chosen))[0],
        state -> state.chosen)"""
    return (
        spark.range(1, numPartitions=1)
        .selectExpr(
            f"CAST(array({', '.join(map(str, shares))}) AS array<int>) AS shares"
        )
        .selectExpr(f"posexplode({schedule_sql})")
        .selectExpr("col.lane", "col.turn", "pos AS slot")
    )
