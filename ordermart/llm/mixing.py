"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and split into blocks of equal word count.
Schedule slots are assigned points from the van der Corput sequence, and each point falls into
one source's interval of the cumulative weights. A source's n-th slot gets its n-th block. Any
contiguous range of slots therefore matches the target proportions with O(log n) error, compared
with O(sqrt(n)) for random sampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    isnan,
    least,
    lit,
    sequence,
    shiftright,
    split,
    struct,
    when,
    xxhash64,
)

from ordermart.llm.columns import NOT_SPACE, SPACE, word_count
from ordermart.llm.documents import document_key, join_corpus_row
from ordermart.operators.joins import splittable_join
from ordermart.operators.ordered import ordered_scan
from ordermart.scratch import store
from ordermart.session import shuffle_partitions

# Bin size used to turn the range join of points and source intervals into an equi-join.
POINTS_PER_CELL = 256


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan that holds sizes and positions, but no text.

    ``sizes``: document, source, size.
    ``targets``: source, source_size, target.
    ``pieces``: slot, offset, source, document, epoch, start, length. In the given ``epoch`` of its
    source, ``length`` words of the document from word ``start`` go to ``offset`` in the slot.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken, source and first_slot per document."""
        doc_usage = self.pieces.groupBy("document").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        documents = splittable_join(
            self.sizes, self.targets, "source", nulls_match=True
        )
        return documents.join(doc_usage, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            "first_slot",
        )

    def apply(self, docs: DataFrame, *, whole: bool = False) -> DataFrame:
        """Return the mixed corpus in slot order, with one row per sampled document and epoch.

        The document at which a source reaches its target is truncated after the last sampled word.
        With ``whole`` it is kept or dropped in full, whichever is nearer the target; ties keep it.
        """
        samples = self.pieces.groupBy("document", "epoch").agg(
            F.sum("length").alias("taken"),
            F.min(struct("slot", "offset")).alias("place"),
        )
        samples = samples.join(self.sizes, "document")
        if whole:
            samples = samples.filter("2 * taken >= size").withColumn(
                "taken", col("size")
            )
        sampled_docs = join_corpus_row(samples, docs, _document_key())
        words = split("row.text", f"(?<={NOT_SPACE})(?={SPACE})")
        truncated = array_join(F.slice(words, 1, col("taken").cast("int")), "")
        text = when(col("taken") < col("size"), truncated).otherwise(col("row.text"))
        rows = sampled_docs.select(
            "place", col("row").withField("text", text).alias("row")
        )
        return rows.orderBy("place").select("row.*")


def measure(docs: DataFrame) -> DataFrame:
    """Compute and store the word count of each document in a corpus with a ``source`` column.

    Null text has size 0, and null is a valid source. Rows are deduplicated on id, source and text;
    rows that differ in any of these are separate documents, even if the id is null or shared.
    """
    sizes = docs.select(
        _document_key().alias("document"), "source", word_count("text").alias("size")
    )
    return store(sizes.distinct())


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = sizes.select("source").distinct().withColumn("sources", lit(1))
    ranked = ordered_scan(sources, [], [asc_nulls_last("source")], sums=["sources"])
    index = ((col("sources_so_far") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", get(lit([*map(float, weights)]), index).alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``share`` times the total word count from ``measure``.

    ``weights`` has ``source`` and ``weight`` columns. Duplicate sources use their largest weight;
    sources without a positive weight are excluded. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed by weight. Each source contributes its
    target rounded to whole words, so only its last block can be partial. Documents without words
    are never sampled, and an empty corpus gives an empty mix. The plan is deterministic given the
    rows and the seed, regardless of row order or partitioning.
    """
    if share < 0 or max_epochs < 1 or block_size < 1:
        raise ValueError(
            "share must not be negative; max_epochs and block_size must be positive"
        )
    targets = store(_compute_targets(sizes, weights, share, max_epochs))
    quotas = targets.withColumn("quota", F.round("target").cast("long")).filter(
        "quota > 0"
    )
    blocks = quotas.select("source", _ceil_div("quota", block_size).alias("blocks"))
    pieces = _split_into_blocks(sizes, quotas, block_size, seed)
    scheduled = splittable_join(
        pieces, interleave_blocks(blocks), ["source", "block"], nulls_match=True
    )
    columns = ("slot", "offset", "source", "document", "epoch", "start", "length")
    return MixPlan(sizes, targets, scheduled.select(*columns))


def interleave_blocks(sources: DataFrame) -> DataFrame:
    """Interleave the ``blocks`` of each ``source``, returning zero-indexed (slot, source, block).

    The point for step i is the bit reversal of i. Every point below a power of two occurs once,
    and points past the last source are skipped, so each source gets exactly one slot per block.
    Ranks are computed arithmetically rather than by sorting, so a large source causes no skew.
    """
    spark = sources.sparkSession
    intervals = ordered_scan(sources, [], ["source"], sums=["blocks"]).select(
        "source",
        (col("blocks_so_far") - col("blocks")).alias("low"),
        col("blocks_so_far").alias("high"),
    )
    cells = sequence(
        _div("low", POINTS_PER_CELL), _div(col("high") - 1, POINTS_PER_CELL)
    )
    intervals = intervals.filter("low < high").withColumn("cell", explode(cells))

    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    bits = max(total_blocks - 1, 1).bit_length()
    steps = spark.range(0, 1 << bits, numPartitions=shuffle_partitions(spark)).toDF(
        "step"
    )
    point = sum(
        _bit("step", position) * (1 << (bits - 1 - position))
        for position in range(bits)
    )
    points = steps.withColumn("point", point).filter(col("point") < total_blocks)
    points = points.withColumn("cell", _div("point", POINTS_PER_CELL))

    # Spark estimates the cell count from the source count, so the merge hint prevents a broadcast.
    matched = points.join(intervals.hint("merge"), "cell").filter(
        "low <= point and point < high"
    )
    rank = _count_earlier_points(col("high"), bits) - _count_earlier_points(
        col("low"), bits
    )
    slot = _count_earlier_points(lit(total_blocks), bits)
    return matched.select(slot.alias("slot"), "source", rank.alias("block"))


def _count_earlier_points(limit: Column, bits: int) -> Column:
    """Count the steps before ``step`` whose point is below ``limit``.

    Each set bit of the step represents a run of 2^position earlier steps, whose points are evenly
    spaced, starting at the value of the low bits of the current step's point.
    """

    def count_in_run(position: int) -> Column:
        spacing = 1 << (bits - position)
        return _ceil_div(limit - col("point") % (spacing // 2), spacing)

    return sum(
        _bit("step", position) * count_in_run(position) for position in range(bits)
    )


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: min(weight * common level, capacity).

    Sources saturate in order of capacity per unit weight. Treating any prefix of that order as
    saturated gives a lower bound on the level, and the correct prefix gives the exact level.
    """
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    max_weights = valid_weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = store(
        splittable_join(totals, max_weights, "source", "left", nulls_match=True)
    )
    sources = sources.withColumn("capacity", col("source_size") * max_epochs)
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    capacity_order = [(col("capacity") / col("weight")).desc(), "source"]
    cumulative = ordered_scan(
        sources.dropna(subset="weight"), [], capacity_order, sums=["weight", "capacity"]
    )
    remaining_budget = budget - (col("capacity_total") - col("capacity_so_far"))
    level = (
        cumulative.agg(F.max(remaining_budget / col("weight_so_far"))).first()[0] or 0.0
    )
    target = least(col("capacity").cast("double"), coalesce("weight", lit(0.0)) * level)
    return sources.select("source", "source_size", target.alias("target"))


def _split_into_blocks(
    sizes: DataFrame, quotas: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Fill each source's quota with documents, reshuffled every epoch, and split into blocks."""
    last_epoch = _ceil_div("quota", col("source_size")) - 1
    doc_epochs = (
        splittable_join(sizes.filter("size > 0"), quotas, "source", nulls_match=True)
        .withColumn("epoch", explode(sequence(lit(0), last_epoch.cast("int"))))
        .select("source", "quota", "document", "epoch", "size")
    )
    shuffle_order = ["epoch", xxhash64(lit(seed), "epoch", "document"), "document"]
    cumulative = ordered_scan(doc_epochs, ["source"], shuffle_order, sums=["size"])

    doc_start = col("size_so_far") - col("size")
    doc_end = least("size_so_far", "quota")
    blocks = sequence(_div(doc_start, block_size), _div(doc_end - 1, block_size))
    block_start = col("block") * block_size
    piece_start = greatest(doc_start, block_start)
    return (
        cumulative.filter(doc_start < doc_end)
        .withColumn("block", explode(blocks))
        .withColumn("offset", piece_start - block_start)
        .withColumn("start", piece_start - doc_start)
        .withColumn("length", least(doc_end, block_start + block_size) - piece_start)
    )


def _document_key() -> Column:
    return document_key("source", "text")


def _bit(col_name: str, position: int) -> Column:
    return shiftright(col_name, position).bitwiseAND(1)


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _ceil_div(dividend: Column | str, divisor: Column | int) -> Column:
    dividend = col(dividend) if isinstance(dividend, str) else dividend
    return _div(dividend + (divisor - 1), divisor)
