"""Test preference pair formatting. All chat turns are synthetic."""

import re
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix
from random import Random

import pytest

from tests.llm.support import table
from tests.support import max_partition_fraction, get_query_plan, collect_sorted_rows
from trophylake.llm.preferences import ChatTemplate, format_preferences

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COMPACT_TEMPLATE = ChatTemplate("<", ":", ">", " ", "bot")


@pytest.fixture(params=["ordinary", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_large")


def make_turns_df(spark, rows):
    return table(spark, TURNS_SCHEMA, rows, "side part chosen prompt")


def test_common_prefix_is_rendered_once_and_loss_mask_covers_only_responses(spark):
    prompt_turns = [
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Hello"),
        (1, 2, "user", "2+2?"),
    ]
    chosen, rejected = (
        make_turns_df(spark, [*prompt_turns, (1, 3, "assistant", response)])
        for response in ("4", "five")
    )
    formatted = format_preferences(chosen, rejected)
    assert formatted.toArrow().to_pylist() == [
        {
            "conv_id": 1,
            "part": 0,
            "prompt_turns": 3,
            "prompt": "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n"
                for _, _, role, text in prompt_turns
            ),
            "chosen": "<|im_start|>assistant\n4<|im_end|>\n",
            "rejected": "<|im_start|>assistant\nfive<|im_end|>\n",
            "chosen_mask": [{"start": 22, "end": 33}],
            "rejected_mask": [{"start": 22, "end": 36}],
            "trainable": True,
        }
    ]
    assert not re.search("EvalPython|InArrow|InPandas", get_query_plan(formatted))


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("turns_per_part", [3, 512])
def test_concatenated_parts_match_reference_rendering(spark, turns_per_part):
    rng = Random(9)

    def random_turns(length: int) -> list[tuple]:
        return [
            (rng.choice(["user", "bot"]), rng.choice(["", "é😀"]))
            for _ in range(length)
        ]

    pairs = [
        (random_turns(rng.randint(1, 9)), random_turns(rng.randrange(9)))
        for _ in range(150)
    ]
    pairs = [
        [prefix + random_turns(rng.randrange(3)) + suffix for _ in range(2)]
        for prefix, suffix in pairs
    ]
    sides = [
        make_turns_df(
            spark,
            [
                (conv_id, index, *turn)
                for conv_id, pair in enumerate(pairs)
                for index, turn in enumerate(pair[side])
            ],
        )
        for side in range(2)
    ]
    formatted = (
        format_preferences(*sides, COMPACT_TEMPLATE, turns_per_part)
        .orderBy("conv_id", "part")
        .toArrow()
        .to_pylist()
    )

    def render_turns(turns: list[tuple]) -> str:
        return "".join(f"<{role}:{text}> " for role, text in turns)

    for pair, (_, parts) in zip(
        pairs, groupby(formatted, itemgetter("conv_id")), strict=True
    ):
        parts, prefix_length = list(parts), len(commonprefix(pair))
        assert "".join(part["prompt"] for part in parts) == render_turns(
            pair[0][:prefix_length]
        )
        for name, side in zip(("chosen", "rejected"), pair):
            target_texts = [
                part[name][span["start"] : span["end"]]
                for part in parts
                for span in part[f"{name}_mask"]
            ]
            assert "".join(part[name] for part in parts) == render_turns(
                side[prefix_length:]
            )
            assert target_texts == [
                f"{text}>" for role, text in side[prefix_length:] if role == "bot"
            ]


@pytest.mark.usefixtures("either_size")
def test_handles_edge_case_conversations(spark):
    long_text = "x" * 3_000_000
    shared_rows = [
        (1, None, None, None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    chosen = make_turns_df(
        spark,
        [*shared_rows, *shared_rows, (2, 1, "bot", long_text), (3, 0, "bot", "alone")],
    )
    rejected = make_turns_df(spark, [*reversed(shared_rows), (2, 1, "bot", None)])
    formatted = format_preferences(chosen, rejected, COMPACT_TEMPLATE)
    assert collect_sorted_rows(
        formatted.select("conv_id", "prompt", "chosen", "rejected", "trainable")
    ) == [
        (1, "<unknown:> ", "", "", False),
        (2, "<user:a> <user:b> ", f"<bot:{long_text}> ", "<bot:> ", True),
        (3, "", "<bot:alone> ", "", False),
    ]
    assert format_preferences(chosen.limit(0), rejected.limit(0)).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_large_conversation_with_identical_turn_numbers_avoids_partition_skew(spark):
    skewed_turns = make_turns_df(
        spark, [(1, 0, "bot", str(index)) for index in range(900)]
    )
    formatted = format_preferences(
        skewed_turns,
        skewed_turns.where("text != '500'"),
        COMPACT_TEMPLATE,
        turns_per_part=10,
    )
    assert formatted.count() == 90 and max_partition_fraction(formatted) < 0.4
