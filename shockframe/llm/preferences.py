"""Format chosen and rejected conversations as a shared prompt and two completions with loss masks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shockframe.llm.expressions import let

CONV_ID = "conv_id"
UNKNOWN_ROLE = "unknown"
MASK_DDL = "array<struct<start: int, stop: int>>"
SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format (ChatML by default) and the roles included in the loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    between_turns: str = "\n"
    trained_roles: Sequence[str] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of ``(role, text)`` turns as a single string."""
        suffix = lit(self.end_of_turn + self.between_turns)
        return concat_ws(
            "",
            transform(
                turns, lambda turn: concat(self._header(turn), turn.text, suffix)
            ),
        )

    def loss_mask(self, turns: Column) -> Column:
        """Return the spans of ``render(turns)`` that cover the text and end-of-turn markers of ``trained_roles``.

        Offsets are computed from lengths rather than by searching, so markers inside the text can't shift them.
        """

        def accumulate_turn(acc: Column, turn: Column) -> Column:
            start = acc.length + length(self._header(turn))
            stop = start + length(turn.text) + len(self.end_of_turn)
            extended_mask = array_append(
                acc.mask, struct(start.alias("start"), stop.alias("stop"))
            )
            mask = when(turn.role.isin(*self.trained_roles), extended_mask).otherwise(
                acc.mask
            )
            return struct(
                (stop + len(self.between_turns)).alias("length"), mask.alias("mask")
            )

        initial_state = struct(
            lit(0).alias("length"), array().cast(MASK_DDL).alias("mask")
        )
        return aggregate(turns, initial_state, accumulate_turn).mask

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn.role, lit(self.after_role))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per ``conv_id`` from two ``(conv_id, turn, role, text)`` DataFrames.

    ``prompt`` renders the first ``n_prompt_turns`` turns, where both sides match in role and text.
    ``chosen`` and ``rejected`` render the remaining turns, so prompt plus completion is the full
    conversation. ``chosen_mask`` and ``rejected_mask`` hold the spans of each completion included in the
    loss, as 0-based code point offsets with an exclusive ``stop``. ``usable`` is false if either mask is
    empty, e.g. when the sides are identical, one is a prefix of the other, or one is missing.

    Identical rows are deduplicated. Distinct rows with the same turn number are sorted by role and text,
    and null turn numbers sort first. A null role becomes 'unknown' and null text becomes empty. Rows with
    a null ``conv_id`` are dropped, and extra columns are ignored. Turns are only ever collected per
    example, in a single shuffle.
    """
    turn = struct(
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )

    def tag_side(df: DataFrame, side: str) -> DataFrame:
        return df.where(col(CONV_ID).isNotNull()).select(
            CONV_ID, lit(side).alias("side"), turn.alias("turn")
        )

    def collect_turns(side: str) -> Column:
        sorted_turns = sort_array(collect_set(when(col("side") == side, col("turn"))))
        return transform(sorted_turns, lambda row: row.dropFields("turn")).alias(side)

    turns = tag_side(chosen, "chosen").unionByName(tag_side(rejected, "rejected"))
    pairs = turns.groupBy(CONV_ID).agg(*map(collect_turns, SIDES))
    with_prompt_length = pairs.withColumn(
        "n_prompt_turns", common_prefix_length(*map(col, SIDES))
    )
    completions = {
        side: F.slice(side, with_prompt_length.n_prompt_turns + 1, size(side))
        for side in SIDES
    }
    formatted = with_prompt_length.select(
        CONV_ID,
        "n_prompt_turns",
        template.render(F.slice("chosen", 1, with_prompt_length.n_prompt_turns)).alias(
            "prompt"
        ),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )
    return formatted.withColumn(
        "usable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    first_mismatch = array_position(
        zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False
    )
    return let(
        first_mismatch,
        lambda position: when(position > 0, position - 1).otherwise(size(left)),
    ).cast("int")
