"""Chat records of any layout as one training text with a loss mask.

Records come as prompt and completion, as instruction and output, or as lists
of messages.  The nested field paths of a record column are hashed; that
fingerprint selects a declarative mapping to canonical turns (role, text).

Each turn is written as ``<|turn|>role<|text|>text<|end|>``.  In roles and texts
every backslash is doubled and ``<|`` becomes ``<\\|``, so markers inside them
stay text and reading gives back exactly what was written.

Defined results for odd rows: a null text or role counts as empty; a record
without turns gives an empty text; repeated rows are turns of their own; turns
with equal numbers are ordered by role and text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED = "assistant"


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """Nested field paths in alphabetical order; ``[]`` stands for list items."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    if isinstance(kind, StructType):
        return sorted(p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}"))
    return [path]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _turns(**texts: str) -> str:
    return "array(" + ", ".join(f"struct('{role}' AS role, {text} AS text)" for role, text in texts.items()) + ")"


_NAMES = "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END"
_TASK = "concat_ws('\\n\\n', r.instruction, nullif(r.input, ''))"

#: Field paths of a record -> SQL for its turns; ``r`` is the record.
LAYOUTS = {
    (".prompt", ".completion"): _turns(user="r.prompt", assistant="r.completion"),
    (".prompt", ".response"): _turns(user="r.prompt", assistant="r.response"),
    (".system", ".prompt", ".response"): _turns(system="r.system", user="r.prompt", assistant="r.response"),
    (".instruction", ".output"): _turns(user="r.instruction", assistant="r.output"),
    (".instruction", ".input", ".output"): _turns(user=_TASK, assistant="r.output"),
    (".messages[].role", ".messages[].content"): "transform(r.messages, m -> struct(m.role AS role, m.content AS text))",
    (".conversations[].from", ".conversations[].value"): f"transform(r.conversations, m -> struct({_NAMES} AS role, m.value AS text))",
}
_BY_FINGERPRINT = {fingerprint(list(paths)): turns for paths, turns in LAYOUTS.items()}


def canonical_turns(records: DataFrame, record: str, to: str = "turns") -> DataFrame:
    """``records`` with the struct column ``record`` replaced by the list ``to`` of (role, text)."""
    paths = field_paths(records.schema[record].dataType)
    if (turns := _BY_FINGERPRINT.get(fingerprint(paths))) is None:
        raise ValueError(f"no mapping for records with the fields {', '.join(paths)}")
    others = [F.col(f"`{c}`") for c in records.columns if c != record]
    return records.select(*others, F.struct(F.col(record).alias("r")).alias("_r")).select(*others, F.expr(turns.replace("r.", "_r.r.")).alias(to))


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def formatted(turns: Column) -> Column:
    """The training text of a list of turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))), "")


def loss_mask(turns: Column) -> Column:
    """Per turn the numbers of characters to skip, to train on and to skip again; together they cover the text."""

    def mask(turn: Column) -> Column:
        before, text = F.length(escape(turn["role"])) + len(TURN + TEXT), F.length(escape(turn["text"]))
        trained = F.coalesce(turn["role"] == TRAINED, F.lit(False))
        return F.struct(
            F.when(trained, before).otherwise(before + text).alias("skip"), F.when(trained, text).otherwise(F.lit(0)).alias("train"),
            F.lit(len(END)).alias("end"),
        )

    return F.transform(turns, mask)


def _parts(text: Column) -> Column:
    """The turns of a training text, without their end marks."""
    parts = F.split(text, r"<\|end\|>", -1)
    return F.slice(parts, 1, F.size(parts) - 1)


def read_turns(text: Column) -> Column:
    """The list of turns that ``formatted`` has written."""

    def turn(part: Column) -> Column:
        head = F.substring_index(part, TEXT, 1)
        return F.struct(
            unescape(F.substring(head, F.lit(len(TURN) + 1), F.length(head))).alias("role"),
            unescape(F.substring(part, F.length(head) + len(TEXT) + 1, F.length(part))).alias("text"),
        )

    return F.transform(_parts(text), turn)


def trained_text(text: Column, mask: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.zip_with(_parts(text), mask, lambda part, m: unescape(F.substring(part, m["skip"] + 1, m["train"]))), "")


def conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """A table of single turns as one record of messages per conversation."""
    message = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("content"))
    in_order = F.array_sort(F.collect_list(message))
    messages = F.transform(in_order, lambda m: F.struct(m["role"].alias("role"), m["content"].alias("content")))
    return rows.groupBy(F.col(conversation).alias("conv_id")).agg(F.struct(messages.alias("messages")).alias("record"))


def training_texts(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with the columns ``formatted`` and ``mask`` in place of the record."""
    turns = canonical_turns(records, record, "_turns")
    return turns.withColumn("formatted", formatted(F.col("_turns"))).withColumn("mask", loss_mask(F.col("_turns"))).drop("_turns")


def describe(texts: DataFrame) -> DataFrame:
    """What training texts hold, as read back from them: turns, trained text and sizes."""
    turns = read_turns(F.col("formatted"))
    listed = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = trained_text(F.col("formatted"), F.col("mask"))
    return texts.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
