"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns
on each side form that side's completion, with a loss mask marking the spans to train on.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from ordermart.llm.columns import null_to_empty, prefix_scan
from ordermart.operators import groups
from ordermart.operators.joins import splittable_join
from ordermart.operators.ordered import ordered_scan

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``separator``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered_turns = transform(
            turns, lambda turn: concat(self._header(turn), self._body(turn))
        )
        return array_join(rendered_turns, "")

    def mask(self, turns: Column) -> Column:
        """Return the trained role's text spans in ``render`` output, including closing markers."""
        turn_lengths = transform(
            turns, lambda turn: length(self._header(turn)) + length(self._body(turn))
        )

        def build_loss_span(turn: Column, end: Column) -> Column:
            span = struct(
                (end - length(self._body(turn))).alias("start"), end.alias("end")
            )
            return when(turn["role"] == self.trained_role, span)

        return array_compact(
            zip_with(turns, prefix_scan(turn_lengths, operator.add), build_loss_span)
        )

    def is_imitated(self, turns: Column) -> Column:
        """Check whether any turn contains a template marker, which could spoof a turn boundary."""
        markers = [
            marker.strip() for marker in (self.opening, self.closing) if marker.strip()
        ]

        def contains_marker(turn: Column) -> Column:
            content = concat_ws(" ", turn["role"], turn["text"])
            return exists(
                lit(markers).cast("array<string>"), lambda m: content.contains(m)
            )

        return exists(turns, contains_marker)

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.separator))

    def _body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))


def union_sides(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the chosen and rejected turns, tagging each row with its ``side``."""
    chosen_df, rejected_df = (
        df.withColumn("side", lit(s)) for df, s in zip((chosen, rejected), SIDES)
    )
    return chosen_df.unionByName(rejected_df, allowMissingColumns=True)


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per ``conv_id`` from (conv_id, side, turn, role, text) rows.

    Returns ``conv_id``, ``part``, ``shared_turns``, ``prompt``, the completions ``chosen`` and
    ``rejected``, and their loss masks ``chosen_mask`` and ``rejected_mask``: (start, end) spans
    in code points, end exclusive. ``status`` is the first match among ``unpaired`` (one side has
    no turns), ``identical``, ``imitated_marker``, ``no_prompt``, ``no_reply`` (a completion has
    nothing to train on) and ``ok``.

    Turns are compared by position, role and text, so turn numbers may differ between sides. They
    are sorted by ``turn`` (nulls last), then by role and text. Null roles become ``unknown``, null
    texts become empty, and rows are deduplicated. Turns with a null id form one conversation.
    Texts are never truncated. Other columns are ignored, as are rows whose side is neither
    ``chosen`` nor ``rejected``. Empty input returns no rows.

    ``part`` is 0 unless a conversation exceeds ``MAX_GROUP_ROWS`` turns and is split across rows.
    Each row covers only its own turns; concatenate the parts in order to get the full texts.
    """
    pairs = groups.apply_by_group_size(
        _pack_turns(turns), "conv_id", _pair_whole_conversations, _pair_in_parts
    )

    prefix_length = col("shared_turns")
    completions = {side: F.slice(side, prefix_length + 1, size(side)) for side in SIDES}
    masks = {side: template.mask(completions[side]) for side in SIDES}
    status = (
        when(least(*map(size, SIDES)) == 0, "unpaired")
        .when(greatest(*map(size, SIDES)) == prefix_length, "identical")
        .when(template.is_imitated(concat(*SIDES)), "imitated_marker")
        .when(prefix_length == 0, "no_prompt")
        .when(least(*map(size, masks.values())) == 0, "no_reply")
        .otherwise("ok")
    )
    return pairs.select(
        "conv_id",
        "part",
        prefix_length,
        template.render(F.slice("chosen", 1, prefix_length)).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in SIDES),
        *(masks[side].alias(f"{side}_mask") for side in SIDES),
        status.alias("status"),
    )


def _pack_turns(turns: DataFrame) -> DataFrame:
    """Pack each turn into a struct that sorts in conversation order."""
    turn = struct(
        isnull("turn").alias("unnumbered"),
        col("turn").cast("long").alias("number"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        null_to_empty("text").alias("text"),
    )
    return turns.filter(col("side").isin(*SIDES)).select(
        "conv_id", "side", turn.alias("turn")
    )


def _pair_whole_conversations(turns: DataFrame) -> DataFrame:
    return _pair_sides(turns.withColumn("part", lit(0)))


def _pair_in_parts(turns: DataFrame) -> DataFrame:
    """Pair conversations too long for one row. The common prefix ends at the first divergence."""
    distinct_turns = turns.distinct().withColumn("turns", lit(1))
    numbered_turns = ordered_scan(
        distinct_turns, ["conv_id", "side"], ["turn"], sums=["turns"]
    )
    part = floor((col("turns_so_far") - 1) / groups.MAX_GROUP_ROWS).cast("int")
    parts = _pair_sides(numbered_turns.withColumn("part", part))

    divergent_parts = parts.filter(col("shared_turns") < greatest(*map(size, SIDES)))
    first_divergence = divergent_parts.groupBy("conv_id").agg(
        F.min("part").alias("fork")
    )
    prefix_length = when(col("part") > col("fork"), 0).otherwise(col("shared_turns"))
    joined = splittable_join(
        parts, first_divergence, "conv_id", "left", nulls_match=True
    )
    return joined.withColumn("shared_turns", prefix_length).drop("fork")


def _pair_sides(turns: DataFrame) -> DataFrame:
    """Aggregate both sides of a part into one row, with their longest common prefix length."""

    def collect_turns(side: str) -> Column:
        return sort_array(collect_set(when(col("side") == side, col("turn")))).alias(
            side
        )

    def turns_match(left: Column, right: Column) -> Column:
        return left["role"].eqNullSafe(right["role"]) & left["text"].eqNullSafe(
            right["text"]
        )

    matches = array_append(zip_with(*SIDES, turns_match), False)
    prefix_length = (array_position(matches, False) - 1).cast("int")
    pairs = turns.groupBy("conv_id", "part").agg(*map(collect_turns, SIDES))
    return pairs.withColumn("shared_turns", prefix_length)
