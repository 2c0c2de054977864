"""Convert chat event logs into training texts with loss masks.

An event has ``conv_id, turn, message_id, seq, kind, role, text``. ``turn`` and ``message_id``
together identify and order the messages, nulls last; ``seq`` orders the events within a message:

- ``message`` starts a message with its role and any initial text; without a ``message_id`` it is standalone,
- ``delta`` appends streamed text,
- ``edit`` replaces the text,
- ``regenerate`` discards the current response and starts a new one,
- ``delete`` removes the message, unless a later ``message``, ``edit`` or ``regenerate`` restores it.

Logs are partitioned by conversation and sorted in one shuffle, then replayed in a streaming pass. Long
conversations are split into parts of consecutive turns, so no task or row has to hold one in full.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.llm.batches import map_rows
from tideway.llm.columns import null_to_empty

EVENT_KINDS = ("message", "regenerate", "delta", "edit", "delete")

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """The opening and closing turn markers for each role. Unlisted roles are rendered by name using ``other``.

    Markers must have at least two characters and no backslash, and none may start with a suffix of another.
    Text is escaped by inserting a backslash after the first character of each marker and after each
    backslash. This prevents marker injection and is fully reversible.
    """

    markers: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained_role: str = "assistant"
    # Whether the loss mask includes the trained role's closing marker, which teaches the model to stop.
    train_on_closing: bool = False

    @cached_property
    def _marker(self) -> re.Pattern:
        markers = {
            marker for group in (*self.markers.values(), self.other) for marker in group
        }
        return re.compile(
            f"({'|'.join(map(re.escape, sorted(markers, reverse=True)))})"
        )

    @cached_property
    def _risky(self) -> re.Pattern:
        return re.compile(rf"(?={self._marker.pattern}|\\).", re.DOTALL)

    def escape(self, text: str) -> str:
        """Escape all markers and backslashes in ``text``."""
        return self._risky.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return the opening marker, escaped text and closing marker of one turn."""
        opening, separator, closing = self.other
        opening, closing = self.markers.get(role) or (
            opening + self.escape(role) + separator,
            closing,
        )
        return opening, self.escape(text), closing

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in a rendered conversation."""
        role_by_marker = {opening: role for role, (opening, _) in self.markers.items()}
        tokens = self._marker.split(formatted)
        for marker, text in zip(tokens[1::2], tokens[2::2]):
            if marker == self.other[0]:
                role_by_marker[self.other[1]] = self.unescape(text)
            elif marker in role_by_marker:
                yield role_by_marker[marker], self.unescape(text)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id, turn, role, text``) to a log with one event per row.

    Every row becomes a message, including duplicates. Rows with the same turn are ordered by role and text.
    """
    event_defaults = {
        "message_id": F.lit(None).cast("int"),
        "seq": F.lit(0),
        "kind": F.lit("message"),
    }
    return turns.select("conv_id", "turn", "role", "text").withColumns(event_defaults)


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
    chars_per_part: int = 1 << 22,
) -> DataFrame:
    """Replay ``events`` to get the final messages and render them with ``template``.

    Returns ``conv_id, part, n_turns, formatted, loss_spans``. The spans are the code point ranges in
    ``formatted`` that contain the trained role's text. Each conversation produces one row, unless it
    has turns beyond ``turns_per_part`` or exceeds ``chars_per_part``; in that case, concatenating its
    rows in ``part`` order gives the full conversation. Messages are never split.

    A null role or text is treated as empty, a null kind defaults to ``message``, and unknown kinds are
    ignored. Redelivered events with a ``message_id`` are deduplicated. Ties on ``seq`` are broken by
    ``EVENT_KINDS`` order, then by role and text; a null ``seq`` sorts last. Events with a null ``conv_id``
    form one conversation. Conversations whose messages are all deleted are omitted. Other columns are
    ignored. Empty input produces empty output.
    """
    kind = F.coalesce("kind", F.lit("message"))
    turn_bucket = F.coalesce(
        F.floor(F.col("turn") / turns_per_part), F.lit(2**63 - 1)
    ).alias("stretch")
    content_cols = (
        F.make_valid_utf8(null_to_empty(name)).alias(name) for name in ("role", "text")
    )
    valid_events = events.filter(kind.isin(*EVENT_KINDS))
    event_log = valid_events.select(
        "conv_id",
        turn_bucket,
        "turn",
        "message_id",
        "seq",
        kind.alias("kind"),
        *content_cols,
    )
    position_cols = map(
        F.asc_nulls_last, ("conv_id", "stretch", "turn", "message_id", "seq")
    )
    sort_keys = [
        *position_cols,
        F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")),
        "role",
        "text",
    ]
    schema = f"""{event_log.select("conv_id").schema.toDDL()}, part struct<stretch long, piece int>, n_turns long,
        formatted string, loss_spans array<struct<start long, end long>>"""
    sorted_events = event_log.repartition("conv_id", "stretch").sortWithinPartitions(
        *sort_keys
    )
    return map_rows(
        sorted_events, partial(_format_partition, template, chars_per_part), schema
    )


def _format_partition(
    template: ChatTemplate, chars_per_part: int, events: Iterator[tuple]
) -> Iterator[tuple]:
    for (conv_id, turn_bucket), bucket_events in groupby(events, itemgetter(0, 1)):
        messages = (
            _replay_events(event[4:] for event in group)
            for _, group in groupby(bucket_events, _get_message_key)
        )
        for part_index, rendered in enumerate(
            _render_parts(template, chars_per_part, filter(None, messages))
        ):
            yield conv_id, (turn_bucket, part_index), *rendered


def _get_message_key(event: tuple) -> object:
    """Return the key that groups events by message. A standalone message gets a unique key."""
    _, _, turn, message_id, _, kind, _, _ = event
    return object() if message_id is None and kind == "message" else (turn, message_id)


def _replay_events(events: Iterable[tuple]) -> tuple[str, str] | None:
    """Return a message's final role and text from its ordered ``seq, kind, role, text`` events, or None if deleted."""
    message_role, chunks, is_deleted = "", [], False
    for (_, kind, role, text), _ in groupby(events):
        if kind == "delete":
            is_deleted = True
        elif kind == "delta":
            chunks.append(text)
        else:
            chunks, is_deleted = [text], False
        message_role = (
            (role or message_role) if kind == "message" else (message_role or role)
        )
    return None if is_deleted else (message_role, "".join(chunks))


def _render_parts(
    template: ChatTemplate, chars_per_part: int, messages: Iterable[tuple[str, str]]
) -> Iterator[tuple]:
    """Yield the turn count, formatted text and loss spans of each part."""
    turns, loss_spans, n_chars = [], [], 0
    for role, text in messages:
        opening, body, closing = template.render(role, text)
        if role == template.trained_role:
            start = n_chars + len(opening)
            loss_spans.append(
                (
                    start,
                    start
                    + len(body)
                    + (len(closing) if template.train_on_closing else 0),
                )
            )
        turns.append(opening + body + closing)
        n_chars += len(turns[-1])
        if n_chars >= chars_per_part:
            yield len(turns), "".join(turns), loss_spans
            turns, loss_spans, n_chars = [], [], 0
    if turns:
        yield len(turns), "".join(turns), loss_spans


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash the output of :func:`format_chats` so it can be audited against its source.

    Returns per conversation: ``n_turns``; ``turns_sha256`` over each role and text, both newline-terminated;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``.
    SHA-256 cannot be parallelized, so a single task streams each conversation's parts in order.
    """
    sorted_chats = chats.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = f"""{chats.select("conv_id").schema.toDDL()}, n_turns long, turns_sha256 string, loss_chars long,
        loss_sha256 string, formatted_chars long"""
    return map_rows(
        sorted_chats.select("conv_id", "formatted", "loss_spans"),
        partial(_digest_partition, template),
        schema,
    )


def _digest_partition(
    template: ChatTemplate, parts: Iterator[tuple]
) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, formatted, loss_spans in conv_parts:
            for role, text in template.parse(formatted):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                template.unescape(formatted[span["start"] : span["end"]])
                for span in loss_spans
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(formatted)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
