"""Formats conversations as training text, with the parts that count for the loss.

The template is a black box: a function from a list of turns to a text. The
spans of the turns are found by rendering one more turn at a time and comparing
each text with the one before. A template that changes what it wrote for earlier
turns can't be cut up this way; it is recognised and reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role, text
Template = Callable[[list[Turn]], str]

_CONTROL = re.compile(r"\\|</?s>|<</?SYS>>|\[/?(?:INST|ROLE)")
#: What :func:`escape` leaves of a control string's start or a backslash.
_ESCAPED = re.compile(r"([\\<\[])\\")
#: Stands in for a turn's text to find where the template puts it.
_PROBE = "\ue000"

_MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>"), "system": ("<<SYS>>\n", "\n<</SYS>>\n\n")}


def escape(text: str) -> str:
    """Puts a backslash after the first character of each control string, which so stands nowhere in one piece, and of each backslash."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(r"\1", text)


def instruction_template(turns: list[Turn]) -> str:
    """Instruction marks around user turns, an end mark after assistant turns; other roles are named."""
    out = []
    for role, text in turns:
        head, tail = _MARKS.get(role) or (f"[ROLE {quote(role, safe='')}] ", " [/ROLE]")
        out.append(f"{head}{escape(text)}{tail}")
    return "".join(out)


def instruction_role(head: str) -> str:
    """The role that :func:`instruction_template` stated before a turn's text."""
    known = {marks[0]: role for role, marks in _MARKS.items()}
    return known[head] if head in known else unquote(head.removeprefix("[ROLE ").removesuffix("] "))


def spans(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int, int]] | None]:
    """The formatted text, and for each turn where its span, its text and the text's end lie.

    No spans if the template rewrites earlier turns.
    """
    before, found = template([]), []
    for k, (role, _) in enumerate(turns):
        now, probe = template(turns[: k + 1]), template([*turns[:k], (role, _PROBE)])
        if not now.startswith(before) or not probe.startswith(before) or _PROBE not in probe[len(before) :]:
            return template(turns), None
        at = probe.index(_PROBE, len(before))
        found.append((len(before), at, len(now) - (len(probe) - at - 1)))
        before = now
    return before, found


def format_conversations(conversations: DataFrame, template: Template = instruction_template, role_of: Callable[[str], str] = instruction_role) -> DataFrame:
    """One formatted text for each conversation of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, formatted, turns (role and text as read back from the
    formatted text), loss_spans (start and end, in code points, of each
    assistant text) and rewrites_history; if that is true, turns and loss_spans
    are null. Turns follow ``turn``, repeated ones their role and text. Null
    roles and texts are empty. An empty table gives an empty result.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    key = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, formatted string, turns array<struct<role: string, text: string>>, loss_spans array<struct<start: int, end: int>>, rewrites_history boolean"
    arrow = pa.schema([
        ("formatted", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("rewrites_history", pa.bool_()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for turns in batch.column("turns").to_pylist():
                text, found = spans([(t["role"], t["text"]) for t in turns], template)
                back = found and [(role_of(text[a:b]), b, c) for a, b, c in found]
                rows.append({
                    "formatted": text,
                    "turns": None if found is None else [{"role": r, "text": unescape(text[b:c])} for r, b, c in back],
                    "loss_spans": None if found is None else [{"start": b, "end": c} for r, b, c in back if r == "assistant"],
                    "rewrites_history": found is None,
                })
            made = pa.RecordBatch.from_pylist(rows, arrow)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *made.columns], ["conv_id", *arrow.names])

    return whole.mapInArrow(run, schema)


def digests(formatted: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of formatted conversations, all taken from the formatted text."""
    # Escapes are undone by the same rule as in unescape().
    loss = F.array_join(F.transform("loss_spans", lambda s: F.regexp_replace(F.substring("formatted", s["start"] + 1, s["end"] - s["start"]), _ESCAPED.pattern, "$1")), "")
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.withColumn("loss", loss).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
