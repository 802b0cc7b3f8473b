"""Format conversation pairs for preference training.

The leading turns shared by the chosen and rejected conversations are rendered once as the prompt.
The remaining turns of each form its completion, with a loss mask covering only assistant output.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import takewhile
from operator import eq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtrace.functions import aggregate
from formtrace.llm.batches import ddl_to_arrow_schema, map_partition_rows, batch_by_size
from formtrace.llm.checkpoints import store
from formtrace.llm.vocabulary import Vocabulary
from formtrace.operators.joins import lookup_join

SEGMENT_TURNS = 1024

_EXAMPLE_SCHEMA = """conv_id long, segment long, n_shared_turns int, prompt string, prompt_ids array<int>,
    chosen string, chosen_ids array<int>, chosen_mask array<boolean>,
    rejected string, rejected_ids array<int>, rejected_mask array<boolean>"""


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``start``, role, newline, text, ``end``, newline.

    The two special tokens use the vocabulary's first two free ids. Inside a turn their strings are
    encoded as plain text, so message content cannot inject a new turn.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def render(
        self, turns: Sequence[dict], encode: Callable[[str], list[int]], start_id: int
    ) -> tuple[str, list[int], list[bool]]:
        """Return the text, token ids and a loss mask over the trained role's text and ``end``."""
        parts, ids, mask = [], [], []
        newline_ids = encode("\n")
        for turn in turns:
            role, text = turn["role"], turn["text"]
            header_ids = [start_id, *encode(role), *newline_ids]
            body_ids = [*encode(text), start_id + 1]
            parts.append(f"{self.start}{role}\n{text}{self.end}\n")
            ids += header_ids + body_ids + newline_ids
            mask += [False] * len(header_ids) + [role == self.trained_role] * len(
                body_ids
            )
            mask += [False] * len(newline_ids)
        return "".join(parts), ids, mask


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Run ``format_marked_turns`` on two separate DataFrames of ``conv_id, turn, role, text``."""

    def label_turns(turns: DataFrame, is_chosen: bool) -> DataFrame:
        return turns.select(
            "conv_id", "turn", "role", "text", F.lit(is_chosen).alias("is_chosen")
        )

    turns = label_turns(chosen, True).unionByName(label_turns(rejected, False))
    return format_marked_turns(turns, vocabulary, template, segment_turns)


def format_marked_turns(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build one example per conversation pair from ``conv_id, is_chosen, turn, role, text`` rows.

    Each example has ``n_shared_turns``; ``prompt``, ``chosen`` and ``rejected`` as both text and
    ``_ids``; and a ``_mask`` for each completion. Turns are compared by role and text. Identical
    conversations yield two empty completions. If one conversation is missing, its completion and
    the prompt are empty.

    Null text is treated as empty, and a null role defaults to the template's ``unknown_role``.
    Null turn numbers sort first, and ties are broken by role and text. Rows are deduplicated. Rows
    with a null ``conv_id`` are dropped, and rows with a null ``is_chosen`` belong to both sides.

    To bound row size, a pair is split into a new row with the next ``segment`` every
    ``segment_turns`` turn numbers. Concatenate the columns in segment order to reassemble it. The
    prompt ends in the first segment where the two sides diverge.

    Turns are shuffled once, and only multi-segment pairs need an earlier comparison pass. Sides
    read from the same file are shuffled in one row, where their shared turns compress away.
    """
    messages = turns.filter("conv_id IS NOT NULL").select(
        F.expr("CAST(conv_id AS LONG)"),
        F.expr(f"greatest(turn, 0L) DIV {segment_turns} AS segment"),
        "is_chosen",
        "turn",
        F.struct(
            F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
            F.expr("make_valid_utf8(coalesce(text, '')) AS text"),
        ).alias("message"),
    )
    segments = lookup_join(
        _group_by_segment(messages),
        _find_early_divergences(messages),
        ["conv_id"],
        "left",
    )
    flagged_segments = segments.selectExpr(
        "conv_id", "segment", "segment > fork", "chosen", "rejected"
    )
    output_columns = ddl_to_arrow_schema(_EXAMPLE_SCHEMA).names

    def iter_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = vocabulary.text_encoder()
        start_id = vocabulary.first_free_id()
        for conv_id, segment, has_diverged, chosen_turns, rejected_turns in rows:
            n_shared = (
                0
                if has_diverged
                else sum(takewhile(bool, map(eq, chosen_turns, rejected_turns)))
            )
            prompt, prompt_ids, _ = template.render(
                chosen_turns[:n_shared], encode, start_id
            )
            chosen_completion = template.render(
                chosen_turns[n_shared:], encode, start_id
            )
            rejected_completion = template.render(
                rejected_turns[n_shared:], encode, start_id
            )
            yield conv_id, segment, n_shared, prompt, prompt_ids, *chosen_completion, *rejected_completion

    def render_partition(rows: Iterator[tuple]) -> Iterator[dict]:
        for batch in batch_by_size(iter_examples(rows), _count_characters):
            yield dict(zip(output_columns, zip(*batch)))

    return map_partition_rows(flagged_segments, render_partition, _EXAMPLE_SCHEMA)


def _group_by_segment(messages: DataFrame) -> DataFrame:
    """Collect each segment's messages into sorted ``chosen`` and ``rejected`` arrays."""
    sorted_messages_expr = (
        "sort_array(collect_set(struct(turn, message)) FILTER (WHERE {})).message"
    )
    return aggregate(
        messages,
        ["conv_id", "segment"],
        chosen=sorted_messages_expr.format("is_chosen IS NOT FALSE"),
        rejected=sorted_messages_expr.format("is_chosen IS NOT TRUE"),
    )


def _find_early_divergences(messages: DataFrame) -> DataFrame:
    """Return the first differing segment as ``fork`` for pairs that diverge before the last one."""
    multi_segment_ids = store(
        messages.filter("segment > 0").select("conv_id").distinct()
    )
    divergences = aggregate(
        _group_by_segment(
            lookup_join(messages, multi_segment_ids, ["conv_id"], "left_semi")
        ),
        ["conv_id"],
        fork="min(IF(chosen = rejected, NULL, segment))",
        last="max(segment)",
    )
    return store(divergences.filter("fork < last").drop("last"))


def _count_characters(example: tuple) -> int:
    return sum(len(value) for value in example if isinstance(value, str))
