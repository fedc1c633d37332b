"""Chat records of many layouts as one marked-up text with a loss mask.

The nested field paths of a record are its schema; a hash of those that any layout names selects a
declarative mapping to turns of a role and a text. It is the mapping with the most fields that are all there,
whatever further fields a record has. The template marks turns with control strings. Where a text
holds a control string of this or another common template, a backslash breaks it, and
backslashes are doubled, so the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TURN, END = "<|turn|>", "<|end|>\n"
LEARNT_ROLE = "assistant"
#: Beginnings of strings that control chat templates.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>")

_BREAK = re.compile("(?=" + "|".join(map(re.escape, CONTROLS)) + ").|\\\\", re.S)
_JOIN = re.compile(r"\\(.)", re.S)
_HEAD = re.compile(r"((?:\\.|[^\\\n])*)\n", re.S)


@dataclass(frozen=True)
class Layout:
    """How a layout's fields make turns.

    Either ``turns`` names a list whose items have the fields ``role`` and ``text`` (in the order of ``order``,
    if given), or ``fields`` lists (role, field names) in order; the fields of one turn are joined by a blank line.
    """

    name: str
    paths: tuple[str, ...]
    turns: str = ""
    role: str = "role"
    text: str = "content"
    order: str = ""
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict, hash=False)


def _pairs(name: str, *fields: tuple[str, tuple[str, ...]]) -> Layout:
    return Layout(name, tuple(f for _, names in fields for f in names), fields=fields)


LAYOUTS = (
    Layout("messages", ("messages[].role", "messages[].content"), "messages"),
    Layout("speakers", ("conversations[].from", "conversations[].value"), "conversations", "from", "value",
           roles={"human": "user", "gpt": "assistant"}),
    Layout("numbered turns", ("turns[].turn", "turns[].role", "turns[].text"), "turns", "role", "text", "turn"),
    _pairs("prompt and completion", ("user", ("prompt",)), ("assistant", ("completion",))),
    _pairs("prompt and response", ("user", ("prompt",)), ("assistant", ("response",))),
    _pairs("question and answer", ("user", ("question",)), ("assistant", ("answer",))),
    _pairs("instruction", ("user", ("instruction",)), ("assistant", ("output",))),
    _pairs("instruction with input", ("user", ("instruction", "input")), ("assistant", ("output",))),
    _pairs("instruction and response", ("user", ("instruction",)), ("assistant", ("response",))),
    _pairs("instruction with context", ("user", ("instruction", "context")), ("assistant", ("response",))),
    _pairs("question and response", ("user", ("question",)), ("assistant", ("response",))),
    _pairs("question with system", ("system", ("system_prompt",)), ("user", ("question",)), ("assistant", ("response",))),
    _pairs("instruction with system", ("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
)


def field_paths(value: object, prefix: str = "") -> set[str]:
    """The paths of all leaves; items of lists share the path of their list followed by []."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{prefix}.{k}" if prefix else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, prefix + "[]") for v in value))
    return {prefix}


def fingerprint(paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def layout_of(record: object, layouts: dict[str, Layout | None]) -> Layout | None:
    """The layout with the most fields of those whose fields ``record`` has all, the first of equals.

    ``layouts`` holds the known ones by fingerprint; what is chosen for another set of fields is added to it.
    """
    known = [layout for layout in layouts.values() if layout]
    paths = field_paths(record) & {path for layout in known for path in layout.paths}
    mark = fingerprint(paths)
    if mark not in layouts:
        layouts[mark] = max((x for x in known if paths.issuperset(x.paths)), key=lambda x: len(x.paths), default=None)
    return layouts[mark]


def canonical_turns(record: object, layouts: dict[str, Layout | None]) -> tuple[str | None, list[tuple[str, str]]]:
    """The layout's name and the turns; no name and no turns for a layout that is not known."""
    layout = layout_of(record, layouts)
    if layout is None or layout.turns and not all(isinstance(t, dict) for t in record[layout.turns]):
        return None, []
    if not layout.turns:
        turns = [(role, [record[n] for n in names]) for role, names in layout.fields]
        return layout.name, [(role, "\n\n".join(_text(p) for p in parts if p or len(parts) == 1)) for role, parts in turns]
    items = record[layout.turns]
    if layout.order:
        items = sorted(items, key=lambda t: (t.get(layout.order) is None, t.get(layout.order) or 0))
    turns = [(_text(t.get(layout.role)), _text(t.get(layout.text))) for t in items]
    return layout.name, [(layout.roles.get(role, role), text) for role, text in turns]


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def escape(text: str) -> str:
    """Break every control string with a backslash after its first character; double backslashes."""
    return _BREAK.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _JOIN.sub(r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text, and the spans of it (in characters) on which a model is trained."""
    out, size, learnt = [], 0, []
    for role, text in turns:
        head, body = f"{TURN}{escape(role).replace(chr(10), chr(92) + chr(10))}\n", escape(text)
        if role == LEARNT_ROLE:
            learnt.append((size + len(head), size + len(head) + len(body)))
        out += [head, body, END]
        size += len(head) + len(body) + len(END)
    return "".join(out), learnt


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a text made by ``render``."""
    turns = []
    for part in formatted.split(END)[:-1]:
        head = _HEAD.match(part, len(TURN))
        turns.append((unescape(head[1]), unescape(part[head.end():])))
    return turns


_FORMATTED = (StructType().add("layout", "string").add("formatted", "string")
              .add("learnt", ArrayType(StructType().add("start", "long").add("end", "long"))))


def _format(layouts: tuple[Layout, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {fingerprint(layout.paths): layout for layout in layouts}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, out = batch.slice(at, 256), []
                for record in part.column("record").to_pylist():
                    try:
                        name, turns = canonical_turns(json.loads(record or "null"), known)
                    except json.JSONDecodeError:
                        name, turns = None, []
                    formatted, learnt = render(turns)
                    out.append((name, formatted, [{"start": a, "end": b} for a, b in learnt]))
                names, texts, spans = zip(*out)
                kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(texts, pa.string()),
                                                  pa.array(spans, kind)], ["id", *_FORMATTED.names])
    return run


def format_chats(records: DataFrame, id_col: str = "conv_id", record_col: str = "record",
                 layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Format chat records given as JSON text.

    Returns one row per row of ``records``: the id column, layout (the name of the layout found), formatted, and learnt
    (spans of ``formatted`` that hold the assistant's texts). A null text or role counts as empty. A record that is
    null, no JSON or of an unknown layout has a null layout and an empty text.
    """
    rows = records.select(F.col(id_col).alias("id"), F.col(record_col).cast("string").alias("record"))
    schema = StructType([rows.schema["id"], *_FORMATTED.fields])
    return rows.mapInArrow(_format(layouts), schema).withColumnRenamed("id", id_col)


def turn_records(rows: DataFrame) -> DataFrame:
    """One JSON record per conversation from a table with a row per turn (conv_id, turn, role, text).

    Rows of the same turn are ordered by role and text; rows without a turn come last. A conversation is one record, so it must fit in
    one; rows without conv_id make one conversation.
    """
    turn = F.struct(F.coalesce("turn", F.lit((1 << 63) - 1)).alias("turn"), "role", "text")
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.to_json(F.struct("turns"), {"ignoreNullFields": "false"}).alias("record"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            turns = read_back(row["formatted"])
            learnt = "".join(unescape(row["formatted"][s["start"]:s["end"]]) for s in row["learnt"])
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            out.append((row["conv_id"], len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learnt),
                        hashlib.sha256(learnt.encode()).hexdigest(), len(row["formatted"])))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def chat_report(rows: DataFrame) -> DataFrame:
    """Format conversations given by turn and read them back from the result: sizes and digests."""
    formatted = format_chats(turn_records(rows.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")))
    return formatted.select("conv_id", "formatted", "learnt").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
