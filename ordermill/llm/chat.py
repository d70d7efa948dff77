"""Render conversations as training text with a loss mask, using a compiled chat template.

Rendering a message depends only on the message and its position. A conversation of any length can
therefore be rendered in parts across many tasks, and the parts concatenate to the same text.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, row_number, struct
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.frames import stored
from ordermill.llm.tasks import MEGABYTE, Batches, map_batches, split_batches
from ordermill.llm.templates import Program, RenderBuffer, Turn, Value, compile_template
from ordermill.operators.lookup import lookup_join

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_BATCH_BYTES = 4 * MEGABYTE


@dataclass(frozen=True)
class ChatFormat:
    r"""A chat template, its constants, and the control strings to escape in messages.

    Control strings are matched case-insensitively and escaped with a backslash after the first
    character: `</s>` becomes `<\/s>`. Already escaped text gets another backslash, so escaping is
    reversible. `turn_pattern` captures each role and content, and is only needed to parse output.
    """

    template: str
    controls: tuple[str, ...]
    constants: Mapping[str, Value] = field(default_factory=dict)
    turn_pattern: str | None = None

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters at least, and no backslash"
            )
        suffix_chars = "".join(control[1:] for control in self.controls).lower()
        if any(control[0].lower() in suffix_chars for control in self.controls):
            raise ValueError(
                "a character that opens a control string may not stand inside one"
            )
        self.compile()

    def compile(self) -> Program:
        return compile_template(self.template, self.constants)

    def escape(self, text: str) -> str:
        return self._opener.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped_opener.sub(lambda match: match[0][0], text)

    def read_turns(self, text: str) -> list[tuple[str, str]]:
        """Parse formatted text into the unescaped role and content of each message."""
        matches = re.findall(self.turn_pattern, text, re.S)
        return [
            (self.unescape(role), self.unescape(content)) for role, content in matches
        ]

    @cached_property
    def _opener(self) -> re.Pattern:
        return self._openers("")

    @cached_property
    def _escaped_opener(self) -> re.Pattern:
        return self._openers(r"\\")

    def _openers(self, suffix: str) -> re.Pattern:
        patterns = (
            rf"{re.escape(c[0])}{suffix}(?=\\*{re.escape(c[1:])})"
            for c in self.controls
        )
        return re.compile("|".join(patterns) or "(?!)", re.I)


# Supports arbitrary roles and includes only assistant content in the loss mask.
PLAIN_CHAT = ChatFormat(
    template="""
        {{- begin }}
        {%- for message in messages %}
            {{- '<|role|>' ~ message.role ~ '<|says|>' }}
            {%- if message.role == learner %}
                {%- generation %}{{ message.content }}{% endgeneration %}
            {%- else %}
                {{- message.content }}
            {%- endif %}
            {{- end ~ '\\n' }}
        {%- endfor %}
        {%- if add_generation_prompt %}{{ '<|role|>' ~ learner ~ '<|says|>' }}{% endif -%}
    """,
    controls=("<s>", "</s>", "<|role|>", "<|says|>", "[INST]", "[/INST]"),
    constants={
        "begin": "<s>",
        "end": "</s>",
        "learner": "assistant",
        "add_generation_prompt": False,
    },
    turn_pattern=r"<\|role\|>(.*?)<\|says\|>(.*?)</s>\n",
)


def format_conversations(
    turns: DataFrame,
    chat: ChatFormat = PLAIN_CHAT,
    part_turns: int = 4096,
    part_chars: int = 4 * MEGABYTE,
) -> DataFrame:
    """Render `turns` (`conv_id`, `turn`, `role`, `text`), normally as one row per conversation.

    Each row has `conv_id`, `first_turn`, `n_turns`, `text` and `loss_spans`, the `start` and `end`
    code point offsets of generation block output within that row's text. Conversations exceeding
    `part_turns` messages or `part_chars` characters are split into several rows at message
    boundaries. Concatenate them in `first_turn` order to get the full text.

    Messages are ordered by `turn` (nulls last), with ties broken by role and text. Duplicate rows
    are all rendered. A null role or text is treated as empty, and rows with a null `conv_id` form
    one conversation. Empty input produces empty output, and extra columns are ignored.
    """
    messages = turns.select(
        *(col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        *(coalesce(col(n).cast("string"), lit("")).alias(n) for n in ("role", "text")),
    )
    chunk_id = floor(col("turn") / part_turns).alias("stretch")
    # Wrap the join key in a struct to make the join null-safe.
    messages = messages.withColumn("key", struct("conv_id", chunk_id))
    with_offsets = lookup_join(
        messages, _compute_chunk_offsets(messages, part_turns), ["key"], "left"
    )

    partition_cols = ["conv_id", "before"]
    sort_cols = [col("turn").asc_nulls_last(), "role", "text"]
    chunk_window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    full_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = coalesce("before", lit(0)) + row_number().over(chunk_window) - 1
    total = coalesce("total", F.count("*").over(full_window))
    numbered = with_offsets.withColumns({"place": position, "total": total})
    ordered = numbered.sortWithinPartitions(*partition_cols, "place").drop(
        "key", "turn"
    )
    render = partial(_render_batches, chat=chat, part_chars=part_chars)
    return map_batches(ordered, render, from_arrow_schema(_FORMATTED_SCHEMA))


def compute_conversation_digests(
    formatted: DataFrame, chat: ChatFormat = PLAIN_CHAT
) -> DataFrame:
    """Parse formatted conversations and return one row of verification checksums for each.

    `turns_sha256` hashes the role and text of all `n_turns` messages, each field followed by a
    newline. `loss_chars` and `loss_sha256` cover the unescaped text in the loss spans, and
    `formatted_chars` counts all text. Hashing is sequential, so a single task streams all parts
    of a conversation.
    """
    if chat.turn_pattern is None:
        raise ValueError("a format without a turn pattern cannot be read back")
    parts = formatted.select("conv_id", "first_turn", "text", "loss_spans")
    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn")
    return map_batches(
        ordered, partial(_digest_batches, chat=chat), from_arrow_schema(_DIGEST_SCHEMA)
    )


def _compute_chunk_offsets(messages: DataFrame, part_turns: int) -> DataFrame:
    """For long conversations, compute each chunk's offset (`before`) and the message `total`."""
    count = col("count")
    conv_window = Window.partitionBy("key.conv_id")
    running_window = conv_window.orderBy(col("key.stretch").asc_nulls_last())
    offset = F.sum(count).over(running_window) - count
    total = F.sum(count).over(conv_window)
    chunks = messages.groupBy("key").count()
    chunks = chunks.select("key", offset.alias("before"), total.alias("total"))
    return stored(chunks.where(col("total") > part_turns))


def _render_batches(batches: Batches, chat: ChatFormat, part_chars: int) -> Batches:
    program = chat.compile()

    def render_parts() -> Iterator[tuple]:
        rows = _iter_rows(
            batches, "conv_id", "before", "role", "text", "place", "total"
        )
        for (conv_id, _), messages in groupby(rows, itemgetter(0, 1)):
            buffer, n_turns = RenderBuffer(), 0
            for _, _, role, text, position, total in messages:
                if n_turns and buffer.length >= part_chars:
                    yield conv_id, position - n_turns, n_turns, "".join(
                        buffer.parts
                    ), buffer.spans
                    buffer, n_turns = RenderBuffer(), 0
                if position == 0:
                    program.opening(None, buffer)
                program.turn(
                    Turn(chat.escape(role), chat.escape(text), position, total), buffer
                )
                if position == total - 1:
                    program.closing(None, buffer)
                n_turns += 1
            yield conv_id, position + 1 - n_turns, n_turns, "".join(
                buffer.parts
            ), buffer.spans

    return _to_record_batches(render_parts(), _FORMATTED_SCHEMA)


def _digest_batches(batches: Batches, chat: ChatFormat) -> Batches:
    def compute_digests() -> Iterator[tuple]:
        rows = _iter_rows(batches, "conv_id", "text", "loss_spans")
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                formatted_chars += len(text)
                for role, content in chat.read_turns(text):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    n_turns += 1
                for span in spans:
                    loss_text = chat.unescape(text[span["start"] : span["end"]])
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return _to_record_batches(compute_digests(), _DIGEST_SCHEMA)


def _iter_rows(batches: Batches, *columns: str) -> Iterator[tuple]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        yield from zip(*(batch[name].to_pylist() for name in columns))


def _to_record_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(len(value) if isinstance(value, str) else 8 for value in row)
        if buffer_size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
