"""Chat transcripts from event logs, rendered for training.

A log holds events of messages: their start, streamed deltas, edits and regenerations.  The log is partitioned by
conversation and sorted by message and sequence number; each message's events fold into its final text, which is
rendered at once.  Only the current message is held, so a conversation of any length streams through.  A training
program needs the turns of a conversation together and in order, which is why one conversation stays in one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# What stands before and after the text of each role's turns; other roles are named in their mark.
MARKS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>")}
OTHER = ("[ROLE] ", " [TEXT] ", " [/ROLE]")
CONTROL = sorted({mark.strip() for marks in (*MARKS.values(), OTHER) for mark in marks})
CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL)) + r"|\\")
ESCAPED = re.compile(r"\\(\\?)")
TURN = re.compile(
    "|".join(
        [f"(?P<{role}>{re.escape(a)}(?P<{role}_text>.*?){re.escape(b)})" for role, (a, b) in MARKS.items()]
        + [f"(?P<other>{re.escape(OTHER[0])}(?P<name>.*?){re.escape(OTHER[1])}(?P<other_text>.*?){re.escape(OTHER[2])})"]
    ),
    re.DOTALL,
)
RENDERED = "conv_id long, turn long, formatted string, loss_start long, loss_end long"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
BATCH_ROWS = 512


def escape(text: str) -> str:
    """Break every control string with a backslash after its first character; a backslash itself is doubled."""
    return CONTROL_PATTERN.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int | None, int | None]:
    """A turn's training text, and where its loss mask begins and ends: assistant texts only."""
    before, after = MARKS.get(role, (f"{OTHER[0]}{escape(role)}{OTHER[1]}", OTHER[2]))
    body = escape(text)
    mask = (len(before), len(before) + len(body)) if role == "assistant" else (None, None)
    return f"{before}{body}{after}", *mask


def parse(formatted: str) -> tuple[str, str]:
    """(role, text) of a rendered turn."""
    found = TURN.fullmatch(formatted)
    role = next(r for r in (*MARKS, "other") if found[r] is not None)
    return (unescape(found["name"]) if role == "other" else role), unescape(found[f"{role}_text"])


def fold(events: Iterable[dict]) -> Iterator[tuple[object, str, str]]:
    """(conversation, role, final text) of each message, from events in order.

    ``message`` starts a message, ``delta`` appends to its text, ``edit`` replaces it, ``regenerate`` discards it and
    starts over with the event's own text.  Any other kind of event leaves the text alone.  Events before a message's
    start begin a message themselves.  Null texts and roles count as empty."""
    now, role, parts = None, "", []
    for event in events:
        at, kind, text = (event["conv_id"], event["message"]), event["event"], event["text"] or ""
        if now is None or at != now or kind == "message":
            if now is not None:
                yield now[0], role, "".join(parts)
            now, role, parts = at, event["role"] or "", []
        if kind in ("edit", "regenerate"):
            parts = []
        if kind in ("message", "delta", "edit", "regenerate"):
            parts.append(text)
    if now is not None:
        yield now[0], role, "".join(parts)


def in_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def format_chats(events: DataFrame) -> DataFrame:
    """Rendered turns of every conversation, in order within their partition.

    ``events`` has conv_id (long), message and seq (order of messages, and of events within one), event, role and text;
    other columns are ignored.  Events that tie are taken by kind, role and text.  A conversation's training text is
    its turns' ``formatted`` in order; ``loss_start`` and ``loss_end`` delimit the part of a turn that is learned."""
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])
    columns = ["conv_id", "message", "seq", "event", "role", "text"]

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rendered() -> Iterator[dict]:
            last, turn = object(), 0
            for conv, role, text in fold(row for batch in batches for row in batch.to_pylist()):
                turn = turn + 1 if conv == last else 0
                last = conv
                yield dict(zip(schema.names, (conv, turn, *render(role, text)), strict=True))

        yield from in_batches(rendered(), schema)

    return events.select(columns).repartition("conv_id").sortWithinPartitions(*columns).mapInArrow(turns, RENDERED)


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests of each conversation as read from its rendered turns: all turns, and all text under the loss mask."""
    schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in (c.split()[0] for c in DIGESTS.split(", "))])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            now = None
            for row in (row for batch in batches for row in batch.to_pylist()):
                if now is None or row["turn"] == 0:
                    if now is not None:
                        yield finished(now)
                    now = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "all": hashlib.sha256(), "loss": hashlib.sha256()}
                role, text = parse(row["formatted"])
                now["n_turns"] += 1
                now["formatted_chars"] += len(row["formatted"])
                now["all"].update(f"{role}\n{text}\n".encode())
                if row["loss_start"] is not None:
                    learned = unescape(row["formatted"][row["loss_start"] : row["loss_end"]])
                    now["loss_chars"] += len(learned)
                    now["loss"].update(learned.encode())
            if now is not None:
                yield finished(now)

        yield from in_batches(conversations(), schema)

    return rendered.mapInArrow(digests, DIGESTS)


def finished(state: dict) -> dict:
    return state | {"turns_sha256": state["all"].hexdigest(), "loss_sha256": state["loss"].hexdigest()}
