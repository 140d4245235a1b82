import random

from shockframe.llm.preferences import ChatTemplate, format_preferences
from shockframe.workspace import create_small_df
from tests.llm.support import assert_no_python_udfs

# All chat turns in this module are synthetic test data.
SHORT_TEMPLATE = ChatTemplate("[", "]", "$", "")


def create_turns_df(spark, rows):
    df = create_small_df(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    return df.selectExpr("*", "'extra' AS side", "'extra' AS prompt").repartition(3)


def test_formats_single_preference_pair(spark):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "2+2?")]
    chosen = prompt_turns + [(1, 2, "assistant", "4 🙂")]
    rejected = prompt_turns + [(1, 2, "assistant", "5"), (1, 3, "user", "No")]
    formatted_df = format_preferences(
        create_turns_df(spark, chosen), create_turns_df(spark, rejected)
    )
    assert formatted_df.first().asDict(recursive=True) == {
        "conv_id": 1,
        "n_prompt_turns": 2,
        "prompt": "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n",
        "chosen": "<|im_start|>assistant\n4 🙂<|im_end|>\n",
        "rejected": "<|im_start|>assistant\n5<|im_end|>\n<|im_start|>user\nNo<|im_end|>\n",
        "chosen_mask": [{"start": 22, "stop": 35}],
        "rejected_mask": [{"start": 22, "stop": 33}],
        "usable": True,
    }
    assert_no_python_udfs(formatted_df)


def test_random_pairs_split_after_common_prefix_and_mask_only_assistant_turns(spark):
    rng = random.Random(6)

    def generate_turns(max_turns: int) -> list[tuple[str, str]]:
        texts = ["a", "b", "", "é🙂", "$[assistant]", "long " * 5000]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    prompts = [[("system", "s"), *generate_turns(4)] for _ in range(150)]
    pairs = [
        (prompt + generate_turns(3), prompt + generate_turns(3)) for prompt in prompts
    ]
    rows_by_side = [
        [
            (conv_id, index, *turn)
            for conv_id, pair in enumerate(pairs)
            for index, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    rows = (
        format_preferences(
            *(create_turns_df(spark, side) for side in rows_by_side), SHORT_TEMPLATE
        )
        .orderBy("conv_id")
        .collect()
    )
    for row, pair in zip(rows, pairs, strict=True):
        prefix_length = max(
            n for n in range(min(map(len, pair)) + 1) if pair[0][:n] == pair[1][:n]
        )
        assert row.n_prompt_turns == prefix_length and row.usable == bool(
            row.chosen_mask and row.rejected_mask
        )
        for column, conversation in zip(("chosen", "rejected"), pair):
            assert row.prompt + row[column] == "".join(
                f"[{role}]{text}$" for role, text in conversation
            )
            responses = [
                f"{text}$"
                for role, text in conversation[prefix_length:]
                if role == "assistant"
            ]
            assert [
                row[column][start:stop] for start, stop in row[f"{column}_mask"]
            ] == responses


def test_handles_nulls_ties_duplicates_and_unpaired_conversations(spark):
    prompt_turns = [
        (1, None, None, "n"),
        (1, 0, "user", None),
        (None, 0, "user", "lost"),
    ]
    chosen = [
        *prompt_turns,
        *prompt_turns,
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (2, 0, "assistant", "alone"),
    ]
    formatted_df = format_preferences(
        create_turns_df(spark, chosen),
        create_turns_df(spark, [*prompt_turns, (1, 7, "assistant", "c")]),
        SHORT_TEMPLATE,
    )
    assert [
        (r.prompt, r.chosen, r.rejected, r.usable)
        for r in formatted_df.orderBy("conv_id").collect()
    ] == [
        ("[unknown]n$[user]$", "[assistant]a$[assistant]b$", "[assistant]c$", True),
        ("", "[assistant]alone$", "", False),
    ]
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).count()
        == 0
    )
