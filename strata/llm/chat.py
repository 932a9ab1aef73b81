"""Chat formatting: every assistant turn becomes a training example of its own.

An example consists of all turns before a reply, as context, and that reply,
the only part the model is trained on. The examples of one conversation share
their beginnings, so the conversation is written once, as pieces in turn order,
and an example is a pair of positions in it: its text runs from the start of
the conversation to the end of the reply, and the loss covers the reply. Data
thus grows with the number of turns, not with its square. ``example_texts``
writes the examples out in full where a trainer wants them so.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import stable

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

# Control strings of common chat templates: first character, and what follows it.
_CONTROL = r"(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|INST\]|/INST\])"
_ESCAPE, _UNESCAPE = rf"([<\[])(\\*){_CONTROL}", rf"([<\[])\\(\\*){_CONTROL}"

PIECES = (
    "conv_id long, position long, piece string, start long, reply_start long, reply_end long"
)


def escape(text: Column) -> Column:
    """Put a backslash into control strings, so that a text never holds one.

    One more backslash is added where some stand there already, which makes the
    step reversible: see ``unescape``.
    """
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2")


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(_UNESCAPE, r"\1\2", text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format turns ``(conv_id, turn, role, text)`` as pieces of one text per conversation.

    Returns one row per turn: ``position`` (0-based), the formatted ``piece``,
    its ``start`` in the conversation's text and, for assistant turns, the span
    ``reply_start`` to ``reply_end`` that is trained on (code points). Rows of a
    conversation lie in one partition, in order.

    Turns go by ``turn``, nulls first, and ties by role and text. A null role or
    text is empty; line breaks and backslashes in a role are escaped. Turns
    without ``conv_id`` form one conversation. Other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    header = F.concat(F.lit(TURN_START), escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))), F.lit("\n"))
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.length(header).alias("before"),
        F.concat(header, escape(text), F.lit(TURN_END + "\n")).alias("piece"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    narrow = ordered.select("conv_id", (F.col("role") == "assistant").alias("reply"), "before", "piece")
    return narrow.mapInArrow(_lay_out, PIECES)


def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, position, at = object(), 0, 0
    for batch in batches:
        rows = []
        for conv_id, reply, before, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != conversation:
                conversation, position, at = conv_id, 0, 0
            end = at + len(piece)
            span = (at + before, end - len(TURN_END) - 1) if reply else (None, None)
            rows.append((conv_id, position, piece, at, *span))
            position, at = position + 1, end
        yield _batch(rows, "conv_id position piece start reply_start reply_end", "lltlll")


def _batch(rows: list[tuple], names: str, types: str) -> pa.RecordBatch:
    kinds = {"l": pa.int64(), "t": pa.string()}
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names.split())


def reply_examples(pieces: DataFrame) -> DataFrame:
    """One row per assistant turn: the example's span and the part that is trained on.

    The example's text is the conversation's text from 0 to ``text_end``; all of
    it before ``loss_start`` is context.
    """
    return pieces.where("reply_start IS NOT NULL").select(
        "conv_id",
        F.col("position").alias("turn_position"),
        (F.col("start") + F.length("piece")).alias("text_end"),
        F.col("reply_start").alias("loss_start"),
        F.col("reply_end").alias("loss_end"),
    )


def example_texts(pieces: DataFrame, batch_chars: int = 8_000_000) -> DataFrame:
    """Write each example out in full: ``(conv_id, turn_position, context, reply)``.

    ``pieces`` must come straight from ``format_conversations``. The output
    repeats a conversation's beginning for each of its replies, so it grows with
    the square of the number of turns; batches are bounded by their characters.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = "conv_id turn_position context reply", "lltt"
        conversation, text, rows, chars = object(), "", [], 0
        for batch in batches:
            for conv_id, position, piece, at, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != conversation:
                    conversation, text = conv_id, ""
                if start is not None:
                    rows.append((conv_id, position, text + piece[: start - at], piece[start - at :]))
                    chars += len(text) + len(piece)
                text += piece
                if chars > batch_chars:
                    yield _batch(rows, names, types)
                    rows, chars = [], 0
        yield _batch(rows, names, types)

    return pieces.mapInArrow(write, "conv_id long, turn_position long, context string, reply string")


def reply_texts(pieces: DataFrame) -> DataFrame:
    """What each example is trained on: ``(conv_id, turn_position, reply)``, cut from the stored text by the example's span."""
    examples = reply_examples(pieces).withColumnRenamed("conv_id", "conversation")
    held = (F.col("conv_id").eqNullSafe(F.col("conversation"))) & (F.col("position") == F.col("turn_position"))
    reply = F.substring("piece", F.col("loss_start") - F.col("start") + 1, F.col("loss_end") - F.col("loss_start"))
    return examples.join(pieces.select("conv_id", "position", "start", "piece"), held).select("conv_id", "turn_position", reply.alias("reply"))


def loss_digests(pieces: DataFrame) -> DataFrame:
    """Per conversation with examples: their number, and length and digest of all text they are trained on, in turn order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, done = None, None, []
        for batch in batches:
            for conv_id, _, reply in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != conversation:
                    if state:
                        done.append((conversation, state[0], state[1], state[2].hexdigest()))
                    conversation, state = conv_id, [0, 0, hashlib.sha256()]
                text = unescape(reply)
                state[0] += 1
                state[1] += len(text)
                state[2].update(text.encode())
            if len(done) >= 10_000:
                yield _batch(done, "of_conv n_examples loss_chars loss_sha256", "lllt")
                done = []
        if state:
            done.append((conversation, state[0], state[1], state[2].hexdigest()))
        yield _batch(done, "of_conv n_examples loss_chars loss_sha256", "lllt")

    ordered = reply_texts(pieces).repartition("conv_id").sortWithinPartitions("conv_id", "turn_position")
    return ordered.mapInArrow(digest, "of_conv long, n_examples long, loss_chars long, loss_sha256 string")


_PIECE = re.compile(rf"{re.escape(TURN_START)}([^\n]*)\n(.*){re.escape(TURN_END)}\n", re.DOTALL)


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, one row per conversation.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    break; ``loss_sha256`` and ``loss_chars`` cover the text that the conversation's
    examples are trained on. A digest has to see a conversation's turns one after the
    other, so they stream through one task, of which it keeps only the state of
    the hash. ``pieces`` must come straight from ``format_conversations``.
    """

    pieces = stable(pieces)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, types = "conv_id n_turns turns_sha256 formatted_chars", "lltl"
        conversation, state, done = object(), None, []

        def close() -> None:
            if state:
                done.append((conversation, state[0], state[1].hexdigest(), state[2]))

        for batch in batches:
            for conv_id, piece in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece"))):
                if conv_id != conversation or state is None:
                    close()
                    conversation, state = conv_id, [0, hashlib.sha256(), 0]
                role, text = _PIECE.fullmatch(piece).groups()
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
                state[0] += 1
                state[1].update(f"{role}\n{unescape(text)}\n".encode())
                state[2] += len(piece)
            if len(done) >= 10_000:
                yield _batch(done, names, types)
                done = []
        close()
        yield _batch(done, names, types)

    turns = pieces.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, formatted_chars long")
    both = turns.join(loss_digests(pieces), F.col("conv_id").eqNullSafe(F.col("of_conv")), "left")
    nothing = F.lit(0).cast("long")
    return both.select(
        "conv_id", "n_turns", "turns_sha256", F.coalesce("loss_chars", nothing).alias("loss_chars"),
        F.coalesce("loss_sha256", F.sha2(F.lit(""), 256)).alias("loss_sha256"), "formatted_chars", F.coalesce("n_examples", nothing).alias("n_examples"),
    )
