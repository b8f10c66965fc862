"""Bring conversations of different layouts into one list of turns, and format them for training.

The layout of a row is known by a fingerprint: a hash of those nested field paths filled in it that
any known layout uses, so one table can hold rows of several layouts.  The fingerprint selects a declarative mapping to canonical
turns (role, text).  Formatting marks every turn, escapes control strings inside texts so that they can be read
back, and records where the assistant's words are (the loss mask).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, LongType, StringType, StructField, StructType)

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Marks of this and other chat templates.  One backslash goes after the first character of each inside a text,
# and one more where backslashes stand there already.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPE = re.compile(r"([<\[])(\\*)" + CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + CONTROL)

TURNS = "array<struct<role:string,text:string>>"


def _turn(role: Column | str, text: Column) -> Column:
    return F.struct((F.lit(role) if isinstance(role, str) else role.cast("string")).alias("role"),
                    text.cast("string").alias("text"))


def _listed(column: str, role: str, text: str) -> Column:
    return F.transform(F.coalesce(F.col(column), F.array()), lambda t: _turn(t[role], t[text]))


def _asked(*question: str, answer: str) -> Column:
    asked = F.concat_ws("\n\n", *[F.when(F.col(q) != "", F.col(q)) for q in question])
    return F.array(_turn("user", asked), _turn("assistant", F.col(answer)))


# Field paths of each layout, and its turns.  Where a row fits none exactly, the layout with most of its paths filled is taken.
LAYOUTS = {
    ("messages[].content", "messages[].role"): lambda: _listed("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): lambda: _listed("conversations", "from", "value"),
    ("input", "instruction", "output"): lambda: _asked("instruction", "input", answer="output"),
    ("instruction", "output"): lambda: _asked("instruction", answer="output"),
    ("completion", "prompt"): lambda: _asked("prompt", answer="completion"),
    ("prompt", "response"): lambda: _asked("prompt", answer="response"),
    ("answer", "question"): lambda: _asked("question", answer="answer"),
    ("role", "text"): lambda: F.array(_turn(F.col("role"), F.col("text"))),
}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, at: str = "") -> list[str]:
    """Every leaf of a schema: ``a.b`` inside structs, ``a[]`` inside arrays."""
    if isinstance(kind, StructType):
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return [at]


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}


def _filled(path: str) -> Column:
    """Whether a row has a value, or a list with entries, where ``path`` begins."""
    column = F.col(path.split("[]")[0])
    return F.coalesce(F.size(column) > 0, F.lit(False)) if "[]" in path else column.isNotNull()


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``turns`` to ``records``, for each row by the mapping that its layout selects; raises if no layout fits the table.

    Fields that no layout uses don't matter.  Roles go by their common names; a row with nothing filled has no turns where several
    layouts fit the table.
    """
    present = set(field_paths(records.schema))
    fitting = [paths for paths in LAYOUTS if present.issuperset(paths)]
    if not fitting:
        raise ValueError(f"no layout has the fields {sorted(present)}")
    used = sorted({p for paths in fitting for p in paths})
    filled = F.array_compact(F.array(*[F.when(_filled(p), F.lit(p)) for p in used]))
    # Of layouts with as many paths filled, the one with fewer paths.
    nearest = F.greatest(*[F.struct(sum(_filled(p).cast("int") for p in paths).alias("held"), F.lit(-len(paths)).alias("paths"), F.lit(-i).alias("at"))
                           for i, paths in enumerate(fitting)]) if len(fitting) > 1 else F.struct(F.lit(1).alias("held"), F.lit(0).alias("at"))
    marked = records.withColumns({"_layout": F.sha2(F.array_join(filled, "\n"), 256), "_nearest": nearest})
    turns = F.lit(None).cast(TURNS)
    for i, paths in enumerate(fitting):
        turns = F.when((F.col("_nearest.at") == -i) & (F.col("_nearest.held") > 0), LAYOUTS[paths]().cast(TURNS)).otherwise(turns)
    for paths in fitting:
        key = fingerprint(paths)
        turns = F.when(F.col("_layout") == key, MAPPINGS[key]().cast(TURNS)).otherwise(turns)
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    named = F.transform(F.coalesce(turns, F.array().cast(TURNS)), lambda t: _turn(F.coalesce(names[t["role"]], t["role"]), t["text"]))
    return marked.withColumn("turns", named).drop("_layout", "_nearest")


def gathered_turns(rows: DataFrame) -> DataFrame:
    """conv_id and ``turns`` of a table with one row per turn.

    Rows go by turn, then role, then text, nulls first; repeated rows stay.  A null text or role counts as empty.
    """
    said = F.transform("turns", lambda t: _turn(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))))
    row = F.struct("turn", said.alias("said"))
    return (canonical_turns(rows).groupBy("conv_id")
            .agg(F.flatten(F.transform(F.sort_array(F.collect_list(row)), lambda r: r["said"])).alias("turns")))


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def render(turns: Sequence[tuple[str, str]], learnt: str = "assistant") -> tuple[str, list[int], list[int]]:
    """The formatted conversation, and start and end (code points) of each text that ``learnt`` says."""
    parts, at, starts, ends = [], 0, [], []
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == learnt:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), starts, ends


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    out = []
    for piece in formatted.split(TURN)[1:]:
        role, _, text = piece.removesuffix(END).partition(TEXT)
        out.append((unescape(role), unescape(text)))
    return out


FORMATTED = StructType([StructField("text", StringType()), StructField("loss_starts", ArrayType(LongType())),
                        StructField("loss_ends", ArrayType(LongType()))])


@F.arrow_udf(FORMATTED)
def format_turns(turns: pa.Array) -> pa.Array:
    """``render`` of canonical turns."""
    made = [render([(t["role"] or "", t["text"] or "") for t in c or ()]) for c in turns.to_pylist()]
    return pa.StructArray.from_arrays([pa.array([m[0] for m in made], pa.string()),
                                       pa.array([m[1] for m in made], pa.list_(pa.int64())),
                                       pa.array([m[2] for m in made], pa.list_(pa.int64()))],
                                      names=["text", "loss_starts", "loss_ends"])


DIGESTS = StructType([StructField("n_turns", LongType()), StructField("turns_sha256", StringType()),
                      StructField("loss_chars", LongType()), StructField("loss_sha256", StringType()),
                      StructField("formatted_chars", LongType())])


def digest(formatted: str, starts: Sequence[int], ends: Sequence[int]) -> tuple[int, str, int, str, int]:
    turns = parse(formatted)
    learnt = "".join(unescape(formatted[a:b]) for a, b in zip(starts, ends))
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learnt),
            hashlib.sha256(learnt.encode()).hexdigest(), len(formatted))


@F.arrow_udf(DIGESTS)
def read_back(formatted: pa.Array) -> pa.Array:
    """Counts and digests of what a formatted conversation says, from its text and loss mask alone."""
    rows = [digest(f["text"], f["loss_starts"], f["loss_ends"]) for f in formatted.to_pylist()]
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=DIGESTS.names)


def formatted_digests(rows: DataFrame) -> DataFrame:
    """One row per conversation of a table with one row per turn: digests read back from its formatted text."""
    made = gathered_turns(rows).select("conv_id", format_turns("turns").alias("formatted"))
    return made.select("conv_id", read_back("formatted").alias("d")).select("conv_id", "d.*")
