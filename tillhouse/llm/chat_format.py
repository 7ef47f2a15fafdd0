"""Format conversations for training with a loss mask, and parse the output for auditing.

Each turn is parsed right after rendering, and escaped further until it round-trips. This prevents
text from injecting a turn, while text without conflicts is left unchanged.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, coalesce, col, lit

from tillhouse.llm.batches import map_partition_rows
from tillhouse.llm.chat_grammar import ChatTemplate, Turn, unescape
from tillhouse.llm.documents import or_empty

_LONG, _TEXT = pa.int64(), pa.string()
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": _LONG,
        "stretch": _LONG,
        "part": _LONG,
        "text": _TEXT,
        "loss_spans": pa.list_(pa.struct({"start": _LONG, "end": _LONG})),
    }
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": _LONG,
        "n_turns": _LONG,
        "turns_sha256": _TEXT,
        "loss_chars": _LONG,
        "loss_sha256": _TEXT,
        "formatted_chars": _LONG,
    }
)
_NULL_TURN_SENTINEL = 2**63 - 1


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    stretch_turns: int = 1024,
    part_chars: int = 1 << 22,
) -> DataFrame:
    """Render (conv_id, turn, role, text) rows as (conv_id, stretch, part, text, loss_spans).

    Loss spans are (start, end) code point offsets covering the text of `trained_role`. A typical
    conversation yields one row. A very long one is split at turn boundaries into rows ordered by
    (stretch, part): each stretch is a bucket of `stretch_turns` turn numbers processed by a single
    task, and a part ends once it reaches `part_chars` characters.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept. Rows with a null conv_id form one conversation.
    """
    turn_number = col("turn").cast("long")
    bucketed = turns.select(
        col("conv_id").cast("long"),
        coalesce(
            call_function("div", turn_number, lit(stretch_turns)),
            lit(_NULL_TURN_SENTINEL),
        ),
        turn_number,
        or_empty("role"),
        or_empty("text"),
    ).toDF("conv_id", "stretch", "turn", "role", "text")
    render = partial(_render_parts, template, trained_role, part_chars)
    return _map_sorted_groups(
        bucketed,
        ["conv_id", "stretch"],
        ["turn", "role", "text"],
        render,
        _PARTS_SCHEMA,
    )


def compute_chat_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_chats` and return audit digests for each conversation.

    `turns_sha256` hashes each turn's role and text, each followed by a line feed. `loss_chars`
    and `loss_sha256` cover the unescaped text in the loss spans. SHA-256 is sequential, so a
    conversation's parts are streamed through a single task, one at a time.
    """
    parts = formatted.select(*_PARTS_SCHEMA.names)
    digest = partial(_digest_conversation, template)
    return _map_sorted_groups(
        parts, ["conv_id"], ["stretch", "part"], digest, _DIGESTS_SCHEMA
    )


def _render_parts(
    template: ChatTemplate, trained_role: str, part_chars: int, turns: Iterable[tuple]
) -> Iterator[tuple]:
    part, texts, spans, length = 0, [], [], 0
    for *_, role, text in turns:
        if length >= part_chars:
            yield part, "".join(texts), spans
            part, texts, spans, length = part + 1, [], [], 0
        rendered, parsed = template.render(Turn(role, text))
        if role == trained_role:
            spans.append((length + parsed.start, length + parsed.end))
        texts.append(rendered)
        length += len(rendered)
    yield part, "".join(texts), spans


def _digest_conversation(
    template: ChatTemplate, parts: Iterable[tuple]
) -> Iterator[tuple]:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for *_, rendered, spans in parts:
        formatted_chars += len(rendered)
        for (role, text), _, _ in template.parse(rendered):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in spans:
            text = unescape(rendered[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    yield n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _map_sorted_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    transform: Callable[[Iterable[tuple]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each group's sorted rows through `transform`, without holding the group in memory.

    `group_cols` must be the leading columns of `df`. Their values are prepended to each output row.
    """

    def map_groups(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[: len(group_cols)]):
            yield from (key + result for result in transform(group))

    sorted_df = df.repartition(*group_cols).sortWithinPartitions(
        *group_cols, *sort_cols
    )
    return map_partition_rows(
        sorted_df, map_groups, schema, "text" if "text" in schema.names else None
    )
