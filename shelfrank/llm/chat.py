"""Format conversations as training text with a loss mask, using vectorized byte operations.

To avoid per-turn string concatenation, each task computes segment lengths, cumulative offsets and
a scatter index per byte, then copies all headers and contents into a single Arrow buffer.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columnar import (
    binary_column,
    get_bytes_and_offsets,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    slices_by_size,
)
from shelfrank.llm.frames import text_or_empty
from shelfrank.operators.groups import Groups, apply_per_key

FORMATTED_SCHEMA = (
    "conv_id long, part long, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `divider`, text, `closing`.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the `<` of
    any marker. This prevents content from injecting a turn, and unescaping restores it exactly.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        are_valid_tags = all(
            re.fullmatch(r"<[^<>\\]+>", marker) for marker in self.markers
        )
        if not are_valid_tags or len(set(self.markers)) < len(self.markers):
            raise ValueError(
                f"the markers must be three different tags such as <turn>: {self}"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def escape(self, contents: pa.Array) -> pa.Array:
        """Escape backslashes and markers so that no marker appears in the result."""
        contents = pc.replace_substring(contents, "\\", "\\\\")
        for marker in self.markers:
            contents = pc.replace_substring(contents, marker, "<\\" + marker[1:])
        return contents

    def unescape(self, content: str) -> str:
        """Reverse `escape` for a single string."""
        return re.sub(r"\\(.)", r"\1", content, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one (role, text) pair per turn."""
        turn_pattern = "(.*?)".join(map(re.escape, self.markers))
        matches = re.findall(turn_pattern, formatted, flags=re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in matches]


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_part: int = 512
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) rows as one training `text` per conversation.

    `loss_spans` holds the half-open code point ranges of the trained roles' escaped texts.
    Conversations longer than `turns_per_part` turns are split across rows with a zero-based `part`
    index, so no task has to hold a very large conversation in full.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as separate turns. Rows with a null `conv_id` are
    dropped. Texts are never truncated, and other columns are ignored.
    """

    def group_into_parts(df: DataFrame, groups: Groups) -> DataFrame:
        numbered = groups.add_numbers(
            df, "place", [F.asc_nulls_last("turn"), "role", "text"]
        )
        part = F.floor((F.col("place") - 1) / turns_per_part).alias("part")
        return numbered.groupBy("conv_id", part).agg(
            F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias(
                "turns"
            ),
            F.sum(F.octet_length("role") + F.octet_length("text")).alias("n_bytes"),
        )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(batch["n_bytes"].to_numpy()):
                yield _render_conversations(batch[row_slice], template)

    valid_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", text_or_empty("role"), text_or_empty()
    ).dropna(subset="conv_id")
    return apply_per_key(valid_turns, "conv_id", group_into_parts).mapInArrow(
        render_batches, FORMATTED_SCHEMA
    )


def _render_conversations(
    parts: pa.RecordBatch, template: ChatTemplate
) -> pa.RecordBatch:
    n_turns = pc.list_value_length(parts["turns"]).to_numpy().astype(np.int64)
    turn_offsets = lengths_to_offsets(n_turns)
    turns = parts["turns"].flatten()
    opening, divider, closing = (
        pa.repeat(marker, len(turns)) for marker in template.markers
    )
    role, text = (template.escape(turns.field(name)) for name in ("role", "text"))
    segments = [
        get_bytes_and_offsets(column)
        for column in (opening, role, divider, text, closing)
    ]

    # One row per turn and one column per segment, so row-major order matches the output order.
    lengths = np.column_stack([np.diff(offsets) for _, offsets in segments])
    segment_offsets = lengths_to_offsets(lengths.ravel())
    starts = segment_offsets[:-1].reshape(lengths.shape)
    output = np.frombuffer(pa.allocate_buffer(segment_offsets[-1]), np.uint8)
    for column, (data, _) in enumerate(segments):
        output[concat_ranges(starts[:, column], lengths[:, column])] = data
    part_offsets = segment_offsets[turn_offsets * len(segments)]

    is_trained = pc.is_in(
        turns.field("role"), pa.array(template.trained_roles, pa.string())
    )
    trained_indices = np.flatnonzero(is_trained)
    char_offsets = lengths_to_offsets((output & 0xC0) != 0x80)
    part_starts = char_offsets[
        part_offsets[offsets_to_row_indices(turn_offsets)[trained_indices]]
    ]
    *_, text_start, text_end = char_offsets[starts[trained_indices]].T - part_starts
    spans = pa.StructArray.from_arrays([text_start, text_end], ["start", "end"])
    return pa.record_batch(
        {
            "conv_id": parts["conv_id"],
            "part": parts["part"],
            "n_turns": n_turns,
            "text": binary_column(output, part_offsets).view(pa.string()),
            "loss_spans": list_column(
                spans, np.searchsorted(trained_indices, turn_offsets)
            ),
        }
    )
