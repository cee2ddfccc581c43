"""Format conversations as training text with a loss mask, validated by a round trip through the template's grammar.

Each turn is rendered, parsed back and compared with its source. If they differ, the escape level is
raised until they match. Ordinary text is therefore left unchanged, and no text can inject a turn
boundary. The implementation uses only built-in column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tabweave.functions.columns import evaluate_once

# Escape levels, weakest first: none; the first character of each control string; all such characters, plus "&".
UNESCAPED, CONTROL_STRINGS, CONTROL_CHARACTERS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``.

    A rendered role or text must not contain any of ``controls``. Characters are escaped as numeric
    character references: ``</s>`` becomes ``&#60;/s>``.
    """

    opening: str
    separator: str
    closing: str
    controls: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(
            not marker or marker[0] in "&#;0123456789" for marker in self._role_controls
        ):
            raise ValueError(
                "a marker cannot be empty or start with a character that escapes are made of"
            )
        if not self.closing.startswith(self.controls):
            raise ValueError("a turn must close with a control string")

    def head(self, role: Column, level: int) -> Column:
        """Render a turn's header: the opening marker, escaped role and separator."""
        return concat(
            lit(self.opening),
            _escape(role, self._role_controls, level),
            lit(self.separator),
        )

    def body(self, text: Column, level: int) -> Column:
        """Render a turn's text at the given escape level."""
        return _escape(text, self.controls, level)

    def unescape(self, text: Column) -> Column:
        """Restore an escaped role or text to its original value."""
        for character in [*_first_characters(self._role_controls), "&"]:
            text = replace(text, lit(_reference(character)), lit(character))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse the ``role`` and ``text`` of each turn. Return null unless the whole string matches the grammar."""
        role_pattern = _text_without(self._role_controls)
        text_pattern = _text_without(self.controls)
        opening, separator, closing = map(
            re.escape, (self.opening, self.separator, self.closing)
        )
        turn_pattern = lit(
            rf"\G{opening}({role_pattern}){separator}({text_pattern}){closing}"
        )
        turns = zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )
        return when(regexp_replace(formatted, turn_pattern, lit("")) == "", turns)

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*self.controls, self.separator)))


INSTRUCTION_TAGS = ChatTemplate(
    "<s>[INST]", "[/INST]", "</s>", ("<s>", "</s>", "[INST]", "[/INST]")
)
CHAT_MARKUP = ChatTemplate(
    "<|im_start|>", "\n", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>")
)


def render_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TAGS
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role`` and ``text`` with ``head``, ``body`` and ``escape_level`` added.

    Each turn uses the lowest escape level that round-trips through the parser. A null role or text is
    treated as empty.
    """
    role, text = col("role"), col("text")
    filled = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    min_level = raise_error("the template's grammar is ambiguous")
    head = lit(None)
    body = lit(None)
    for level in (CONTROL_CHARACTERS, CONTROL_STRINGS, UNESCAPED):
        rendered = concat(
            template.head(role, level),
            template.body(text, level),
            lit(template.closing),
        )
        min_level = when(
            template.parse(rendered) == array(struct(role, text)), level
        ).otherwise(min_level)
        head = when(col("escape_level") == level, template.head(role, level)).otherwise(
            head
        )
        body = when(col("escape_level") == level, template.body(text, level)).otherwise(
            body
        )
    return filled.withColumn("escape_level", evaluate_once(min_level)).withColumns(
        {"head": head, "body": body}
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TAGS,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Format conversations as rows of ``conv_id``, ``part``, ``formatted``, ``loss_spans`` and ``n_escaped``.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of a text whose role is in
    ``loss_roles``. A conversation is split into one part per ``turns_per_part`` turn numbers, so a very large
    one is spread across tasks. Concatenating its parts in order gives the full text.

    Turns are ordered by number, then role, then text. Null turn numbers sort last, and duplicate rows are
    kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    part = coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1))
    rendered = render_turns(turns, template).withColumn("part", part).drop("text")
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", "role", template.unescape(col("body"))
    )
    turn_text = concat("head", "body", lit(template.closing))
    end = F.sum(length(turn_text)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = rendered.withColumn(
        "start", end - len(template.closing) - length("body")
    )
    span = when(
        col("role").isin(*loss_roles), struct("start", length("body").alias("length"))
    )
    sorted_turns = sort_array(collect_list(struct("start", turn_text.alias("written"))))
    return with_offsets.groupBy("conv_id", "part").agg(
        array_join(sorted_turns["written"], "").alias("formatted"),
        sort_array(collect_list(span)).alias("loss_spans"),
        count_if(col("escape_level") != UNESCAPED).alias("n_escaped"),
    )


def loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = INSTRUCTION_TAGS
) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    span_texts = transform(
        spans,
        lambda span: substring(
            formatted, span["start"].cast("int") + 1, span["length"]
        ),
    )
    return array_join(transform(span_texts, template.unescape), "")


def _escape(text: Column, controls: Sequence[str], level: int) -> Column:
    targets = {
        UNESCAPED: [],
        CONTROL_STRINGS: controls,
        CONTROL_CHARACTERS: ["&", *_first_characters(controls)],
    }
    for target in targets[level]:
        text = replace(text, lit(target), lit(_reference(target[0]) + target[1:]))
    return text


def _text_without(controls: Sequence[str]) -> str:
    """A pattern for all text up to the next control string. It never backtracks, so time and stack are bounded."""
    first_chars = "".join(map(re.escape, _first_characters(controls)))
    return f"(?:[^{first_chars}]++|(?!{'|'.join(map(re.escape, controls))})[{first_chars}])*+"


def _first_characters(controls: Sequence[str]) -> list[str]:
    return sorted({control[0] for control in controls})


def _reference(character: str) -> str:
    return f"&#{ord(character)};"
