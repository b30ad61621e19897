"""Turn conversations of any known layout into one training format.

Chat data comes as lists of messages, as prompt and answer, or as instructions
with an optional input, under many field names. A record's layout is recognised
by its fingerprint: the hash of its nested field paths. The table ``LAYOUTS`` maps
each fingerprint to an expression that gives the record's turns, so a new layout
is one more line. Everything runs as Spark expressions over ``VARIANT`` records,
and records of different layouts can share a table.

A formatted conversation marks where each turn begins and ends. Texts that
contain such a mark themselves get a backslash before it (one more, if there are
some already), which reading back removes; text can thus never end its own turn.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpulse.llm.arrays import before_each, cuts

TURNS = "array<struct<role string, text string>>"
OPEN, CLOSE = "<turn>", "</turn>"
#: Role whose texts a model learns from.
LEARNED_ROLE = "assistant"
#: Names that other layouts use for the roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """``paths``: the nested fields of a record; ``turns``: SQL over ``record`` that gives its turns."""

    name: str
    paths: str
    turns: str


def _messages(field: str, role: str, text: str) -> str:
    names = ", ".join(f"'{k}', '{v}'" for k, v in ROLE_NAMES.items())
    items = f"variant_get(record, '$.{field}', 'array<struct<{role} string, {text} string>>')"
    return f"transform({items}, m -> struct(coalesce(map({names})[m.{role}], m.{role}) AS role, m.{text} AS text))"


def _pair(question: str, answer: str) -> str:
    return f"array(struct('user' AS role, {question} AS text), struct('assistant' AS role, {answer} AS text))"


def _field(name: str) -> str:
    return f"variant_get(record, '$.{name}', 'string')"


LAYOUTS = (
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content, role>>>", _messages("messages", "role", "content")),
    Layout("shared_chat", "OBJECT<conversations: ARRAY<OBJECT<from, value>>>", _messages("conversations", "from", "value")),
    Layout(
        "numbered_turns",
        "OBJECT<turns: ARRAY<OBJECT<role, text, turn>>>",
        "transform(variant_get(record, '$.turns', 'array<struct<role string, text string>>'), m -> struct(m.role AS role, m.text AS text))",
    ),
    Layout("prompt_completion", "OBJECT<completion, prompt>", _pair(_field("prompt"), _field("completion"))),
    Layout("prompt_response", "OBJECT<prompt, response>", _pair(_field("prompt"), _field("response"))),
    Layout("question_answer", "OBJECT<answer, question>", _pair(_field("question"), _field("answer"))),
    Layout("instruction", "OBJECT<instruction, output>", _pair(_field("instruction"), _field("output"))),
    Layout(
        "instruction_input",
        "OBJECT<input, instruction, output>",
        _pair(f"concat_ws('\\n\\n', {_field('instruction')}, nullif({_field('input')}, ''))", _field("output")),
    ),
)


def field_paths(record: Column) -> Column:
    """A record's nested field names in alphabetical order, without types."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z_]+(\([0-9, ]+\))?", "")


def fingerprint(paths: Column) -> Column:
    return F.sha2(paths, 256)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``layout`` and ``turns`` to records held in the ``VARIANT`` column ``record``.

    A record of an unknown layout, or a null one, gets null for both. Null roles
    and texts become empty strings. Other columns stay.
    """
    seen = records.withColumn("_print", fingerprint(field_paths(F.col("record"))))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for known in reversed(layouts):
        same = F.col("_print") == hashlib.sha256(known.paths.encode()).hexdigest()
        layout = F.when(same, F.lit(known.name)).otherwise(layout)
        turns = F.when(same, F.expr(known.turns)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return seen.withColumns({"layout": layout, "turns": filled}).drop("_print")


def gather_turns(rows: DataFrame) -> DataFrame:
    """One record ``{"turns": [...]}`` per conv_id from rows of (conv_id, turn, role, text).

    Turns follow their number (null first), then role and text, so the order is
    the same in every run; repeated rows stay repeated. A null conv_id is a
    conversation.
    """
    turn = F.struct(F.col("turn"), F.col("role"), F.col("text"))
    gathered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.to_variant_object(F.struct("turns")).alias("record"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)(\\*+</?turn>)", r"\\$1")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)\\(\\*+</?turn>)", "$1")


def _role_mark(role: Column) -> Column:
    """A role on one line: percent signs and line feeds are encoded."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role(mark: Column) -> Column:
    return F.replace(F.replace(mark, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_turns(conversations: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` (start and length in characters, from 0) from the column ``turns``.

    The spans cover the texts of the assistant and nothing else.
    """
    pieces = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(OPEN), _role_mark(t["role"]), F.lit("\n")).alias("head"), _escaped(t["text"]).alias("text"), (t["role"] == LEARNED_ROLE).alias("learned")
        ),
    )
    tail = f"\n{CLOSE}\n"
    starts = before_each(F.transform("_pieces", lambda p: F.length(p["head"]) + F.length(p["text"]) + F.lit(len(tail))), lambda a, b: a + b)
    spans = F.zip_with(
        "_pieces", starts, lambda p, at: F.struct((at + F.length(p["head"])).alias("start"), F.length(p["text"]).alias("length"), p["learned"].alias("learned"))
    )
    learned = F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))
    cut = conversations.withColumn("_pieces", pieces)
    formatted = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["text"], F.lit(tail))), "")
    return cut.withColumns({"formatted": formatted, "loss_spans": learned}).drop("_pieces")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, exactly as they were before formatting."""
    parts = F.split(formatted, f"\n{CLOSE}\n")
    whole = F.slice(parts, 1, F.size(parts) - 1)
    return F.transform(
        whole,
        lambda p: F.struct(
            _role(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"), _unescaped(F.substr(p, F.instr(p, "\n") + 1)).alias("text")
        ),
    )


def read_learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting, joined without anything between."""
    return F.array_join(F.transform(cuts(formatted, spans), _unescaped), "")


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows by turn, and describe what is read back from the result.

    Returns conv_id, n_turns, turns_sha256 (of role and text, a line feed after
    each), loss_chars, loss_sha256, formatted_chars, layout, formatted and loss_spans.
    """
    made = format_turns(canonical_turns(gather_turns(rows)))
    read = made.withColumns({"_turns": read_turns(F.col("formatted")), "_learned": read_learned_text(F.col("formatted"), F.col("loss_spans"))})
    listed = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
        "formatted",
        "loss_spans",
    )
