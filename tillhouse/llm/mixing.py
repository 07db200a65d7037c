"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source's documents are randomly ordered, concatenated and split into blocks of equal word count. The mix is a
sequence of slots, one per block. A golden-ratio sequence assigns each slot a point, the cumulative source weights map
that point to a source, and a source's n-th slot receives its n-th block. As a result, every contiguous range of the
mix, not just the whole, matches the target proportions to within a few blocks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    KEY_COLUMNS,
    arrow_column,
    build_key_columns,
    join_results,
)
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.ordering import running_total
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

MAX_SOURCES = 100_000
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CONTENT_COLUMNS = ("text", "source")
_SOURCES_SCHEMA = pa.schema(
    [
        ("source", pa.string()),
        ("source_no", pa.int64()),
        ("source_size", pa.int64()),
        ("target", pa.float64()),
        ("quota", pa.int64()),
    ]
)


@dataclass(frozen=True)
class MixPlan:
    """A plan for sampling and interleaving documents from multiple sources.

    Each row of ``pieces`` places ``words`` words of a document, beginning at word ``start``, at ``offset`` in the
    block assigned to ``slot``. ``epoch`` is the number of times the document has already been used.
    """

    sizes: DataFrame
    pieces: DataFrame
    n_slots: int

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        sampled_counts = self.pieces.groupBy(*KEY_COLUMNS).agg(
            F.sum("words").alias("taken")
        )
        return self.sizes.join(sampled_counts, list(KEY_COLUMNS), "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs`` in mix order, with one full row per use and the columns unchanged.

        A document that crosses its source's quota is included if at least half of it is sampled.
        """
        samples = (
            self.pieces.groupBy(*KEY_COLUMNS, "epoch", "size")
            .agg(
                F.sum("words").alias("taken"),
                F.min(F.struct("slot", "offset")).alias("turn"),
            )
            .filter("2 * taken >= size")
            .select(*KEY_COLUMNS, "turn")
        )
        packed_docs = docs.select(
            "doc_id",
            *_CONTENT_COLUMNS,
            F.struct("*").dropFields("text").alias("others"),
        )
        sampled_docs = join_results(
            packed_docs,
            samples,
            lambda result: {"turn": result.turn},
            "inner",
            _CONTENT_COLUMNS,
        )
        n_partitions = get_shuffle_partitions(docs.sparkSession)
        ordered_docs = (
            sampled_docs.selectExpr(
                "text",
                "others",
                "turn.*",
                f"int(turn.slot * {n_partitions} div {self.n_slots or 1}L) AS part",
            )
            .repartitionById(n_partitions, "part")
            .dropDuplicates(["part", "slot", "offset"])
            .sortWithinPartitions("part", "slot", "offset")
        )
        return ordered_docs.select(
            *(
                name if name == "text" else F.col("others")[name].alias(name)
                for name in docs.columns
            )
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
    max_sources: int = MAX_SOURCES,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, allocated across ``source`` values by weight.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that receives all
    sources in code-point order, nulls last. Each source is read at most ``max_epochs`` times, and any shortfall is
    redistributed to the others. Targets are rounded to whole words. The plan depends only on the rows and ``seed``.

    Null is treated as a regular source. A text with no words has size 0 and is never sampled. Rows with the same id,
    text and source are deduplicated into one document. One row per source is collected to the driver, so exceeding
    ``max_sources`` raises ``ValueError``. No text is shuffled, and large sources are spread across many tasks.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    doc_sizes = docs.select(
        *build_key_columns(_CONTENT_COLUMNS),
        "doc_id",
        F.col("source").cast("string"),
        word_count.alias("size"),
    )
    doc_sizes = materialize(doc_sizes.distinct())

    size_by_source = dict(
        doc_sizes.groupBy("source").agg(F.sum("size")).take(max_sources + 1)
    )
    if len(size_by_source) > max_sources:
        raise ValueError(
            f"more than {max_sources} sources; group them or raise max_sources"
        )
    source_names = sorted(size_by_source, key=lambda name: (name is None, name))
    source_sizes = [size_by_source[name] for name in source_names]
    source_weights = (
        weights(source_names)
        if callable(weights)
        else [weights.get(name, 0) for name in source_names]
    )
    targets = compute_capped_targets(
        Fraction(volume) * sum(source_sizes),
        source_weights,
        [max_epochs * size for size in source_sizes],
    )
    quotas = [round(target) for target in targets]

    columns = [
        source_names,
        list(range(len(source_names))),
        source_sizes,
        [float(target) for target in targets],
        quotas,
    ]
    sources = spark.createDataFrame(pa.table(columns, schema=_SOURCES_SCHEMA))
    doc_sizes = null_safe_join(doc_sizes, F.broadcast(sources), ["source"], "inner")
    block_counts = [-(-quota // block_words) for quota in quotas]
    pieces = _split_into_blocks(doc_sizes, block_words, seed).join(
        schedule_blocks(spark, block_counts), ["source_no", "block"]
    )
    return MixPlan(doc_sizes, pieces.drop("source_no", "block"), sum(block_counts))


def compute_capped_targets(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no target exceeds its cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for source in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        targets[source] = min(
            Fraction(caps[source]), total * weights[source] / remaining_weight
        )
        total -= targets[source]
        remaining_weight -= weights[source]
    return targets


def schedule_blocks(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block`` index, so that source i fills ``block_counts[i]`` slots.

    Slot k maps to k times the golden ratio, modulo 1, on a grid with one point per slot. Every grid point is visited
    exactly once, so the counts are exact even for a source with a single block.
    """
    n_slots = sum(block_counts)
    cumulative_counts = np.cumsum(block_counts, dtype=np.int64)
    point = F.expr(
        f"bigint(CAST(id AS decimal(19, 0)) * {_find_golden_ratio_step(n_slots)}L % {n_slots or 1}L)"
    )
    source_no = arrow_column(
        spark,
        lambda points: pa.array(
            np.searchsorted(cumulative_counts, points.to_numpy(), "right")
        ),
        pa.int64(),
        point,
    )
    slots = spark.range(n_slots).select(
        F.col("id").alias("slot"), source_no.alias("source_no")
    )
    ranked_slots = running_total(slots, ["source_no"], ["slot"], "1", "rank")
    return ranked_slots.selectExpr("slot", "source_no", "rank - 1 AS block")


def _find_golden_ratio_step(n_slots: int) -> int:
    """Find the step near ``n_slots`` / golden ratio that is coprime to ``n_slots`` and minimizes the discrepancy bound.

    A coprime step visits every point. The discrepancy of the sequence is bounded by the sum of the terms in the
    continued fraction of step / n_slots.
    """

    def compute_discrepancy_bound(step: int) -> int:
        total, dividend = 0, n_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal_step = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(max(1, ideal_step - 200), min(n_slots, ideal_step + 200))
    coprime_steps = (step for step in candidates if math.gcd(step, n_slots) == 1)
    return min(
        coprime_steps,
        key=lambda step: (compute_discrepancy_bound(step), abs(step - ideal_step)),
        default=1,
    )


def _split_into_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source's documents at ``block`` boundaries, up to its quota. Each epoch uses a new random order."""
    doc_epochs = (
        doc_sizes.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((quota - 1) div source_size)))")
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", *KEY_COLUMNS))
        .drop("source_size", "target")
    )
    return (
        running_total(
            doc_epochs,
            ["source_no"],
            ["epoch", "draw", *KEY_COLUMNS],
            "size",
            "through",
        )
        .selectExpr("*", "through - size AS before", "least(through, quota) AS stop")
        .filter("before < stop")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(before div {block_words}, (stop - 1) div {block_words}))"
            ),
        )
        .withColumn("first", F.expr(f"greatest(before, block * {block_words})"))
        .selectExpr(
            *(*KEY_COLUMNS, "doc_id", "source", "source_no", "size", "epoch", "block"),
            f"first % {block_words} AS offset",
            "first - before AS start",
            f"least(stop, (block + 1) * {block_words}) - first AS words",
        )
    )
