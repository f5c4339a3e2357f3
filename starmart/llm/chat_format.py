"""Chat records of many layouts as one marked text, with a loss mask over what the assistant says.

Records come as JSON: lists of messages, prompt and response, instruction and
output.  The set of a record's nested field paths is its schema; the schema's
hash looks up the layout that turns the record into turns, so each distinct
schema is matched with the layouts once per task.  Layouts are data: a new
source needs a new entry in ``LAYOUTS``, not new code.

The formatted text marks each turn.  Markers inside roles and texts get a
backslash more, which ``read_turns`` takes away again, so nothing that a text
says can end a turn, and every text comes back as it was.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
FORMATTED = "layout string, formatted string, loss array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Layout:
    """How records of one layout become turns.

    ``turns`` lists a role and the field of its text, in order.  With ``each``
    they describe every item of that list field, and a role that starts with
    ``@`` is read from the field it names.  ``roles`` renames roles.  Fields of ``optional``
    may be missing; fields that the layout doesn't name are passed over.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    each: str | None = None
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def needs(self) -> set[str]:
        """Paths that a record of this layout must have."""
        fields = {f for role, text in self.turns for f in (text, role[1:] if role[0] == "@" else text)} - set(self.optional)
        return {f"{self.each}[].{f}" for f in fields} if self.each else fields


#: The first layout whose fields a schema has is taken.
LAYOUTS = (
    Layout("messages", (("@role", "content"),), each="messages"),
    Layout("content parts", (("@role", "content[].text"),), each="messages"),
    Layout("conversations", (("@from", "value"),), each="conversations", roles=(("human", "user"), ("gpt", ASSISTANT))),
    Layout("instruction", (("system", "system"), ("user", "instruction"), ("user", "input"), (ASSISTANT, "output")),
           optional=("system", "input")),
    Layout("prompt", (("system", "system"), ("user", "prompt"), (ASSISTANT, "response")), optional=("system",)),
    Layout("completion", (("user", "prompt"), (ASSISTANT, "completion"))),
)


def field_paths(value: object, at: str = "") -> Iterator[str]:
    """The path of every value in a parsed record; the items of a list share theirs."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{at}.{name}" if at else name)
    elif isinstance(value, list):
        yield f"{at}[]"
        for inner in value:
            yield from field_paths(inner, f"{at}[]")
    else:
        yield at


def schema_hash(paths: set[str]) -> bytes:
    """The fingerprint of a schema."""
    return hashlib.sha256("\n".join(sorted(paths)).encode("utf-8", "surrogatepass")).digest()[:16]


def _text(item: object, path: str) -> str | None:
    """The text at a path; the parts of a list are joined, a null is empty, None if the path is missing."""
    field, _, rest = path.partition("[].")
    if not isinstance(item, dict) or field not in item:
        return None
    value = item[field]
    if rest:
        value = "".join(_text(part, rest) or "" for part in value or [])
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def record_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """The turns of a record as pairs of role and text."""
    renamed, found = dict(layout.roles), []
    for item in (record[layout.each] or []) if layout.each else [record]:
        for role, field in layout.turns:
            text = _text(item, field)
            if text is not None or layout.each:
                role = (_text(item, role[1:]) or "") if role[0] == "@" else role
                found.append((renamed.get(role, role), text or ""))
    return found


def escape(text: str) -> str:
    """A text in which no marker occurs."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked text of the turns, and where in it (code points, end exclusive) the assistant's texts stand."""
    pieces, loss, at = [], [], 0
    for role, text in turns:
        head = START + escape(role.replace("\\", r"\\").replace("\n", r"\n")) + "\n"
        body = escape(text)
        if role == ASSISTANT:
            loss.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(pieces), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a marked text, as they were before it was formatted."""
    turns = []
    for turn in formatted.split(END + "\n")[:-1]:
        role, _, text = turn[len(START):].partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def read_loss(formatted: str, loss: Sequence) -> str:
    """All text under the loss mask, unescaped."""
    return "".join(unescape(formatted[span["start"]:span["end"]]) for span in loss)


def format_record(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """A struct for a JSON record: ``layout``, ``formatted`` and ``loss``.

    ``loss`` lists the spans of ``formatted`` (code points, end exclusive) to
    train on.  All three are null for a record that is null, no JSON object, or
    of an unknown schema.  Null texts and roles are empty; an empty list of messages
    gives an empty text.  Equal records give equal results.
    """
    @F.pandas_udf(FORMATTED)
    def convert(records: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, Layout | None] = {}
        for batch in records:
            out = []
            for text in batch:
                try:
                    value = json.loads(text) if text else None
                    paths = set(field_paths(value)) if isinstance(value, dict) else set()
                except (ValueError, RecursionError):
                    paths = set()
                schema = schema_hash(paths)
                if schema not in known:
                    known[schema] = next((x for x in layouts if x.needs() <= paths or paths == {f"{x.each}[]"}), None)
                layout = known[schema]
                out.append((None, None, None) if layout is None else (layout.name, *format_turns(record_turns(value, layout))))
            yield pd.DataFrame(out, columns=["layout", "formatted", "loss"])
    return convert(record)
