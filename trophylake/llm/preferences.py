"""Formatting chosen and rejected conversations for preference training, with built-in expressions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from trophylake.llm.corpus import text_or_empty
from trophylake.operators.ordered import position, scan_in_order
from trophylake.operators.skew import detect_hot_keys, is_hot_key, materialize_and_join
from trophylake.sources.storage import materialize

TURNS_PER_PART = 512

_SIDES = ("chosen", "rejected")
# A turn, with its text, weighs on a task like this many ordinary rows.
_ROWS_PER_TURN = 25


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening + role + after_role + text + closing + between``; the default is ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    between: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        def one(turn: Column) -> Column:
            return concat(
                self._header(turn), turn["text"], lit(self.closing + self.between)
            )

        return array_join(transform(turns, one), "")

    def mask(self, turns: Column) -> Column:
        """The spans of ``render(turns)`` that the loss is taken on: the trained role's texts with their closing."""

        def step(done: Column, turn: Column) -> Column:
            start = done["length"] + length(self._header(turn))
            end = start + length(turn["text"]) + len(self.closing)
            more = array_append(
                done["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, more).otherwise(
                done["spans"]
            )
            return struct(
                (end + len(self.between)).alias("length"), spans.alias("spans")
            )

        nothing = struct(lit(0), array()).cast(
            "struct<length:long, spans:array<struct<start:long, end:long>>>"
        )
        return aggregate(turns, nothing, step, lambda done: done["spans"])

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))


CHAT_ML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two tables of turns (``conv_id, turn, role, text``) by ``conv_id`` and split each pair where it forks.

    The longest run of leading turns that are the same on both sides is rendered once as ``prompt``
    (``prompt_turns`` of them). What follows is rendered as ``chosen`` and ``rejected``, and
    ``chosen_mask`` and ``rejected_mask`` hold the spans to train on, in code points. A row is
    ``trainable`` if both masks have one.

    A pair is one row, with ``part`` 0. So that no conversation has to fit one row or task, a longer
    one than ``turns_per_part`` goes on in further parts, whose texts continue those of the part before.

    Turns are ordered by number, null first, then by role and text; the sides need not number them
    alike. A null text is empty, a null role is ``unknown``, repeated rows count once, and turns
    without ``conv_id`` belong to no pair. Equal sides give empty completions, and a missing side
    gives an empty prompt. Empty tables give no rows, and other columns are ignored.
    """
    turns = _normalize_turns(chosen, "chosen").unionByName(
        _normalize_turns(rejected, "rejected")
    )
    if huge := detect_hot_keys(turns, ["conv_id"], _ROWS_PER_TURN):
        is_huge = is_hot_key(["conv_id"], huge)
        parts = _parts_from_lists(turns.filter(~is_huge), turns_per_part)
        parts = parts.unionByName(
            _parts_from_rows(turns.filter(is_huge), turns_per_part)
        )
    else:
        parts = _parts_from_lists(turns, turns_per_part)

    in_prompt = greatest(
        least(col("common") - col("part") * turns_per_part, size("chosen")), lit(0)
    )
    cut = parts.withColumn("prompt_turns", in_prompt.cast("int")).withColumns(
        {
            "prompt": F.slice("chosen", 1, "prompt_turns"),
            **{
                side: F.slice(side, col("prompt_turns") + 1, size(side))
                for side in _SIDES
            },
        }
    )
    rendered = cut.select(
        "conv_id",
        "part",
        "prompt_turns",
        *[template.render(cut[name]).alias(name) for name in ("prompt", *_SIDES)],
        *[template.mask(cut[side]).alias(f"{side}_mask") for side in _SIDES],
    )
    return rendered.withColumn(
        "trainable", (size("chosen_mask") > 0) & (size("rejected_mask") > 0)
    )


def _normalize_turns(rows: DataFrame, side: str) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown"))
    return rows.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        lit(side).alias("side"),
        col("turn").cast("long").alias("number"),
        struct(role.alias("role"), text_or_empty().alias("text")).alias("turn"),
    )


def _when_side(side: str, value: Column) -> Column:
    return when(col("side") == side, value)


def _parts_from_lists(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Each part's turns of both sides, and the number of turns that its pair has in ``common``, in one shuffle."""
    lists = [
        sort_array(collect_set(_when_side(side, struct("number", "turn"))))[
            "turn"
        ].alias(side)
        for side in _SIDES
    ]
    same = zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right))
    last_part = floor((greatest(*map(size, _SIDES)) - 1) / turns_per_part).cast("int")

    def part(number: Column) -> Column:
        slices = [
            F.slice(side, number * turns_per_part + 1, turns_per_part).alias(side)
            for side in _SIDES
        ]
        return struct(number.alias("part"), *slices)

    pairs = turns.groupBy("conv_id").agg(*lists)
    pairs = pairs.withColumn(
        "common", array_position(array_append(same, False), False) - 1
    )
    return pairs.select(
        "conv_id", "common", inline(transform(sequence(lit(0), last_part), part))
    )


def _parts_from_rows(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """The same for conversations of any length, which no task ever holds; ``common`` is null if all turns are."""
    placed = scan_in_order(
        materialize(turns.distinct()),
        ["conv_id", "side"],
        ["number", "turn"],
        place=position(),
    )
    sides = [F.max(_when_side(side, col("turn"))).alias(side) for side in _SIDES]
    aligned = materialize(
        placed.groupBy("conv_id", (col("place") - 1).alias("place")).agg(*sides)
    )
    differing = aligned.filter(~col("chosen").eqNullSafe(col("rejected")))
    forks = differing.groupBy("conv_id").agg(F.min("place").alias("common"))
    in_order = sort_array(collect_list(struct("place", *_SIDES)))
    parts = aligned.groupBy(
        "conv_id", floor(col("place") / turns_per_part).cast("int").alias("part")
    )
    lists = parts.agg(*[array_compact(in_order[side]).alias(side) for side in _SIDES])
    return materialize_and_join(lists, forks, ["conv_id"], "left")
