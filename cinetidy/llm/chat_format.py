"""Format conversations as training text and locate every turn in it.

A template is any function from turns to text; nothing is known about its inside. Each
conversation is rendered again and again with one more turn. Where the new text starts
with the old one, the rest is the new turn's span. Where it doesn't, the template
rewrites earlier turns when later ones come, and the conversation is flagged. The place
of a turn's own words is found by rendering the same turns with two other texts in it:
what differs between those lies inside. In a flagged conversation that is done within
the whole conversation, since spans in shorter ones no longer hold.

Rows of a conversation are ordered by turn, then role and text. Null role and text count
as empty. A row with a null conversation id belongs to no other and is formatted alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

TRAINED_ROLE = "assistant"


def escaped(text: str) -> str:
    """``text`` without ``<|``: one backslash more wherever only backslashes, or nothing,
    stand between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role_escaped(role: str) -> str:
    return escaped(role.replace("%", "%25").replace("\n", "%0A"))


def _role_unescaped(role: str) -> str:
    return unescaped(role).replace("%0A", "\n").replace("%25", "%")


def _marked(role: str, text: str) -> str:
    return f"<|im_start|>{_role_escaped(role)}\n{escaped(text)}<|im_end|>\n"


#: Turns come again in every longer start of their conversation, so short ones are kept.
_marked_before = lru_cache(maxsize=1 << 16)(_marked)
_SHORT = 1000


def marked_turns(turns: Sequence[Turn]) -> str:
    """The standard template: every turn between control strings, its role on top."""
    return "".join([(_marked_before if len(text) <= _SHORT else _marked)(role, text) for role, text in turns])


def read_back(formatted: str) -> list[Turn]:
    """The turns that the standard template was given."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    return [(_role_unescaped(role), unescaped(text)) for role, text in found]


def _common_start(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _text_span(template: Template, turns: Sequence[Turn], at: int, rendered: str) -> tuple[int, int] | None:
    """Where the text of turn ``at`` lies in ``rendered``; nothing if it was left out."""
    role = turns[at][0]
    one, two = (template([*turns[:at], (role, probe), *turns[at + 1 :]]) for probe in ("0", "1"))
    if one == two:
        return None
    start = _common_start(one, two)
    return start, len(rendered) - (len(one) - start - 1)


def locate_turns(turns: Sequence[Turn], template: Template = marked_turns) -> tuple[str, bool, list[tuple]]:
    """The formatted conversation, whether the template rewrites history, and per turn
    its role, its span, and the span of its text (null where the turn was left out)."""
    before, rewrites, spans = template([]) if turns else "", False, []
    for count in range(1, len(turns) + 1):
        after = template(turns[:count])
        rewrites |= not after.startswith(before)
        text = _text_span(template, turns[:count], count - 1, after) or (None, None)
        spans.append((turns[count - 1][0], len(before), len(after), *text))
        before = after
    if rewrites:
        within = [_text_span(template, turns, i, before) or (None, None) for i in range(len(turns))]
        spans = [(role, *text, *text) for (role, _), text in zip(turns, within)]
    return before, rewrites, spans


_FORMATTED = (
    "conv_id long, formatted string, rewrites_history boolean, "
    "spans array<struct<role:string,start:long,end:long,text_start:long,text_end:long>>"
)


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation with its formatted text and the spans of its turns, and one
    for every row without a conversation id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("role", "start", "end", "text_start", "text_end")
        schema = pa.schema([
            ("conv_id", pa.int64()), ("formatted", pa.string()), ("rewrites_history", pa.bool_()),
            ("spans", pa.list_(pa.struct([("role", pa.string())] + [(n, pa.int64()) for n in names[1:]]))),
        ])
        for batch in batches:
            rows = []
            for conv_id, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                formatted, rewrites, spans = locate_turns([(t["role"], t["text"]) for t in own], template)
                rows.append({"conv_id": conv_id, "formatted": formatted, "rewrites_history": rewrites, "spans": [dict(zip(names, s)) for s in spans]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    known, unknown = turns.where(conv_id.isNotNull()), turns.where(conv_id.isNull())
    whole = known.groupBy(conv_id).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    whole = whole.union(unknown.select(conv_id, F.array(turn)))
    return whole.mapInArrow(run, _FORMATTED)


def digests(conversations: DataFrame) -> DataFrame:
    """What the formatted texts hold, read back from them: the turns, and the text a
    model is trained on (that of assistant turns), as counts and SHA-256 digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = read_back(row["formatted"])
                trained = "".join(
                    unescaped(row["formatted"][s["text_start"] : s["text_end"]])
                    for s in row["spans"]
                    if s["role"] == TRAINED_ROLE and s["text_start"] is not None
                )
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                sha = [hashlib.sha256(t.encode()).hexdigest() for t in (whole, trained)]
                rows.append((row["conv_id"], len(turns), sha[0], len(trained), sha[1], len(row["formatted"])))
            columns = list(zip(*rows)) if rows else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return conversations.select("conv_id", "formatted", "spans").mapInArrow(run, schema)
