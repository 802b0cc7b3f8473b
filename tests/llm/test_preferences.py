"""Test formatting of conversation pairs as a prompt and two completions with loss masks.

All conversation turns are synthetic.
"""

from itertools import compress

from formtrace.llm.preferences import format_marked_turns, format_preferences
from tests.llm.corpus import generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_conversation(conv_id: int | None, *texts: str | None) -> list[tuple]:
    return [
        (conv_id, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)
    ]


def render_chatml(*turns: tuple[str, str]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def collect_preference_examples(spark, vocabulary, chosen, rejected, **options) -> list:
    turn_dfs = (
        spark.createDataFrame(turns, TURNS_SCHEMA) for turns in (chosen, rejected)
    )
    return sorted(format_preferences(*turn_dfs, vocabulary, **options).collect())


def test_prompt_is_shared_prefix_and_loss_mask_selects_assistant_turns(
    spark, vocabulary, tokenizer
):
    chosen = make_conversation(
        1, "Hi", "Hello", "2+2?", "It is 4", "Thanks", "Bye<|im_end|>"
    )
    rejected = make_conversation(1, "Hi", "Hello", "2+2?", "It is 5", "Thanks")
    (row,) = collect_preference_examples(spark, vocabulary, chosen[::-1], rejected)
    assert row.n_shared_turns == 3
    assert row.prompt == render_chatml(
        ("user", "Hi"), ("assistant", "Hello"), ("user", "2+2?")
    )
    assert row.rejected == render_chatml(("assistant", "It is 5"), ("user", "Thanks"))
    for column in ("prompt", "chosen", "rejected"):
        assert tokenizer.decode(row[f"{column}_ids"]) == row[column]
    target_ids = list(compress(row.chosen_ids, row.chosen_mask))
    assert tokenizer.decode(target_ids) == "It is 4<|im_end|>Bye<|im_end|><|im_end|>"
    assert target_ids.count(vocabulary.first_free_id() + 1) == 2
    assert len(row.rejected_mask) == len(row.rejected_ids)


def test_formats_edge_case_pairs(spark, vocabulary):
    long_text = generate_text(1, 80_000)
    malformed_turns = [
        (5, None, None, None),
        (5, 0, "user", "b"),
        *[(5, 0, "user", "a")] * 2,
    ]
    chosen = [
        *make_conversation(1, "q", "a"),
        *make_conversation(2, "q"),
        *make_conversation(3, "q", long_text),
        *make_conversation(4, "x"),
        *malformed_turns,
    ]
    rejected = [
        *make_conversation(1, "q", "a"),
        *make_conversation(3, "q"),
        *make_conversation(4, "y"),
        *malformed_turns[:3],
        *make_conversation(None, "q"),
    ]
    actual = collect_preference_examples(spark, vocabulary, chosen, rejected)
    assert [(row.conv_id, row.prompt, row.chosen, row.rejected) for row in actual] == [
        (1, render_chatml(("user", "q"), ("assistant", "a")), "", ""),
        (2, "", render_chatml(("user", "q")), ""),
        (3, render_chatml(("user", "q")), render_chatml(("assistant", long_text)), ""),
        (4, "", render_chatml(("user", "x")), render_chatml(("user", "y"))),
        (5, render_chatml(("unknown", ""), ("user", "a"), ("user", "b")), "", ""),
    ]


def test_unlabelled_turn_belongs_to_both_conversations(spark, vocabulary):
    (question, chosen), (_, rejected) = make_conversation(
        1, "q", "good"
    ), make_conversation(1, "q", "bad")
    rows = [(*question, None), (*question, True), (*chosen, True), (*rejected, False)]
    turns = spark.createDataFrame(rows, f"{TURNS_SCHEMA}, is_chosen boolean")
    expected = collect_preference_examples(
        spark, vocabulary, [question, chosen], [question, rejected]
    )
    assert format_marked_turns(turns, vocabulary).collect() == expected


def test_concatenated_segments_match_unsegmented_example(spark, vocabulary, as_if_huge):
    texts = [generate_text(i, 3) for i in range(50)]
    conversations = make_conversation(1, *texts), make_conversation(
        1, *texts[:17], "other", *texts[18:45]
    )
    (unsegmented,) = collect_preference_examples(spark, vocabulary, *conversations)
    first, *rest = collect_preference_examples(
        spark, vocabulary, *conversations, segment_turns=8
    )
    assert len(rest) == 6
    assert (
        sum(row.n_shared_turns for row in [first, *rest])
        == unsegmented.n_shared_turns
        == 17
    )
    for column in range(3, len(unsegmented)):
        assert [item for row in [first, *rest] for item in row[column]] == list(
            unsegmented[column]
        )
