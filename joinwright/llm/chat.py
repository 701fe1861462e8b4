"""Format conversations with a chat template and find what the template made of each turn.

A template is any function from a list of turns to one string.  It is rendered for
every longer prefix of a conversation, and each output is compared with the one
before: what follows the common part belongs to the new turn.  Where the common part
is shorter than the output before, the template has rewritten history.  Rendering the
new turn with two other texts as well shows where its own text lies, so the loss mask
covers the texts of assistant turns and nothing else.

The conversation's turns are ordered by turn number (nulls first), then role and text;
repeated rows are turns of their own.  Null roles and texts are empty, and rows
without a conversation id form one conversation.  Each conversation is read by one
task in one pass that keeps only the turns a template looks back on.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 2048
_CONTROL = re.compile(r"<(\\*)\|")
_MASKED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

Turns = list[tuple[str, str]]


@dataclass(frozen=True)
class Template:
    """``render`` makes one string of turns ``(role, text)``.

    ``lookback`` is how many earlier turns can change how a turn is rendered, None for
    all of them.  With a number, conversations of any length take time in proportion.
    """

    render: Callable[[Turns], str]
    lookback: int | None = None


def escaped(text: str) -> str:
    """The text without ``<|``: a backslash more stands between the two characters."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return _MASKED.sub(r"<\1|", text)


def _role(role: str) -> str:
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def render_marked(turns: Turns) -> str:
    """Every turn between control strings, which texts cannot contain."""
    return "".join(f"<|im_start|>{_role(role)}\n{escaped(text)}<|im_end|>\n" for role, text in turns)


#: Each turn is rendered alike after any other, so one earlier turn is enough to compare.
MARKED = Template(render_marked, lookback=1)


def read_marked(output: str) -> Turns:
    """The turns of a string that ``render_marked`` made."""
    return [(_unescaped_role(role), unescaped(text)) for role, text in _TURN.findall(output)]


def _common(a: str, b: str) -> int:
    """Length of the common start of two strings."""
    if b.startswith(a):
        return len(a)
    return len(os.path.commonprefix([a, b]))


@dataclass(frozen=True)
class Change:
    """What a turn did to the output: its last ``dropped`` characters gave way to ``added``.

    The turn's own text lies in ``added[text_start:text_end]``.
    """

    dropped: int
    added: str
    text_start: int
    text_end: int


class Renderer:
    """Renders a conversation turn by turn."""

    def __init__(self, template: Template):
        self.template = template
        self.history: deque[tuple[str, str]] = deque(maxlen=template.lookback)
        self.before = ""

    def add(self, role: str, text: str) -> Change:
        """Render the conversation with one more turn and compare it with the output before."""
        past = list(self.history)
        before = self.template.render(past) if past else ""
        after = self.template.render([*past, (role, text)])
        kept = _common(before, after)
        # Two texts without a common start or end show what the template puts around a text.
        one, two = (self.template.render([*past, (role, probe)]) for probe in ("a", "b"))
        start = _common(one, two)
        end = len(after) - _common(one[start:][::-1], two[start:][::-1])
        self.history.append((role, text))
        return Change(len(before) - kept, after[kept:], max(start - kept, 0), max(end, start) - kept)


def formatted_turns(conversations: DataFrame, template: Template = MARKED, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per turn: what it adds to the formatted conversation, and the part to train on.

    ``conv_id, position, start, dropped, added, loss_start, loss_end``: the
    conversation's output up to ``start`` followed by ``added`` is its output with this
    turn.  ``dropped`` is how much of the output so far this replaces; above 0 the
    template has rewritten history, and loss masks beyond ``start`` no longer hold.
    ``loss_start`` and ``loss_end`` are null for turns of other roles.  Positions in the
    output count code points.  The rows of a conversation follow each other in one
    partition.
    """

    def format_tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renderer, current, position, length = Renderer(template), object(), 0, 0
        for whole in batches:
            for part in (whole.slice(i, ROWS_AT_ONCE) for i in range(0, len(whole), ROWS_AT_ONCE)):
                rows = []
                for key, who, said in zip(*(part.column(c).to_pylist() for c in ("id", "role", "text"))):
                    if key != current:
                        renderer, current, position, length = Renderer(template), key, 0, 0
                    change = renderer.add(who, said)
                    start = length - change.dropped
                    mask = (start + change.text_start, start + change.text_end) if who == trained_role else (None, None)
                    rows.append((position, start, change.dropped, change.added, *mask))
                    position, length = position + 1, start + len(change.added)
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", *names])

    names = ["position", "start", "dropped", "added", "loss_start", "loss_end"]
    kinds = [pa.string() if name == "added" else pa.int64() for name in names]
    rows = conversations.select(
        F.col(conv_id).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, position long, start long, dropped long, added string, loss_start long, loss_end long"
    return ordered.mapInArrow(format_tasks, schema).withColumnRenamed("id", conv_id)


def read_back(formatted: DataFrame, conv_id: str = "conv_id", read: Callable[[str], Turns] = read_marked, unmask: Callable[[str], str] = unescaped) -> DataFrame:
    """Read formatted conversations again, one row each, with digests to compare with the source.

    ``turns_sha256`` is over role, line break, text and line break of every turn that
    ``read`` finds in the output, ``loss_sha256`` over all text under the loss mask.
    ``formatted`` comes from ``formatted_turns``, whose row order it needs; templates
    that rewrite history cannot be read back turn by turn and raise an error.
    """

    def read_tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None
        done: list[tuple] = []

        def finish() -> None:
            if state:
                done.append((current, state["turns"], state["text"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(), state["length"]))

        for batch in batches:
            kind = batch.schema.field("id").type
            for key, start, dropped, added, first, last in zip(*(batch.column(c).to_pylist() for c in ("id", "start", "dropped", "added", "loss_start", "loss_end"))):
                if state is None or key != current:
                    finish()
                    current, state = key, {"turns": 0, "loss_chars": 0, "length": 0, "text": hashlib.sha256(), "loss": hashlib.sha256()}
                if dropped:
                    raise ValueError(f"conversation {key!r}: the template rewrites history at character {start}")
                for role, text in read(added):
                    state["turns"] += 1
                    state["text"].update(f"{role}\n{text}\n".encode())
                if first is not None:
                    trained = unmask(added[first - start : last - start])
                    state["loss_chars"] += len(trained)
                    state["loss"].update(trained.encode())
                state["length"] += len(added)
            if done:
                yield _conversations(done, kind)
                done.clear()
        finish()
        if done:
            yield _conversations(done, kind)

    named = formatted.select(F.col(conv_id).alias("id"), "start", "dropped", "added", "loss_start", "loss_end")
    schema = f"id {named.schema['id'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return named.mapInArrow(read_tasks, schema).withColumnRenamed("id", conv_id)


def _conversations(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    kinds = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays([pa.array(values, k) for values, k in zip(zip(*rows), kinds)], names)
