"""Rendering conversations as training text that provably parses back to its turns. Only built-in functions are used.

The grammar of a conversation is::

    conversation = turn*
    turn         = turn_start field role_end field turn_end
    field        = characters at none of which a control string starts

In a field, a backslash, ``u`` and four hex digits stand for a backslash or the first character of a control string.
Each turn is rendered, parsed and compared with its source, and escaped more heavily until the two are identical. Most
turns stay verbatim, and no text can forge a turn.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from string import punctuation

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    isnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillcast.operators.ordering import add_position
from tillcast.sources.scratch import materialize

_BACKSLASH = "\\"
_ROW_KEY = ("conv_id", "part", "section")


class EscapeMode(IntEnum):
    """What is escaped: nothing, the characters that conflict within a field, or all that could conflict anywhere."""

    NONE = 0
    CONFLICTS = 1
    ALL = 2


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around a turn, and further ``reserved`` strings that a tokenizer or a model would act upon."""

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if not all(
            control and control[0] in punctuation and control[0] != _BACKSLASH
            for control in self.controls
        ):
            raise ValueError(
                "Every control string must start with ASCII punctuation other than a backslash"
            )
        if any(self.turn_end in control[1:] for control in self.controls):
            raise ValueError("No control string may reach across the end of a turn")

    @property
    def controls(self) -> list[str]:
        return [
            marker.rstrip()
            for marker in (
                self.turn_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
        ]

    def escape(self, field: Column, level: EscapeMode) -> Column:
        if level == EscapeMode.NONE:
            return field
        for character in self._escapable:
            conflicts = (
                map(_escape_character, self._escapable)
                if character == _BACKSLASH
                else self.controls
            )
            condition = (
                f"(?={_regex_alternation(conflicts)})"
                if level == EscapeMode.CONFLICTS
                else ""
            )
            field = regexp_replace(
                field,
                condition + _escape_regex(character),
                _BACKSLASH + _escape_character(character),
            )
        return field

    def unescape(self, field: Column) -> Column:
        for character in reversed(self._escapable):
            field = replace(field, lit(_escape_character(character)), lit(character))
        return field

    def parse(self, rendered: Column) -> Column:
        """The turns of a text as ``(role, text)`` structs, or null if it is null or breaks the grammar.

        Each turn must begin where the last one ended and no quantifier backtracks, so the time is linear.
        """
        openers = _escape_regex("".join(self._escapable[1:]))
        field = (
            f"((?:[^{openers}]++|(?!{_regex_alternation(self.controls)})[{openers}])*+)"
        )
        turn = lit(
            r"\G"
            + field.join(
                map(_escape_regex, (self.turn_start, self.role_end, self.turn_end))
            )
        )
        turns = zip_with(
            regexp_extract_all(rendered, turn, 1),
            regexp_extract_all(rendered, turn, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )
        return when(regexp_replace(rendered, turn, lit("")) == "", turns)

    def render(self, role: Column, text: Column) -> Column:
        """One turn at the lightest ``escaping`` that parses back: the ``opening`` before its text, and its ``body``."""
        source = array(struct(role.alias("role"), text.alias("text")))
        attempts = []
        for level in EscapeMode:
            opening = concat(
                lit(self.turn_start), self.escape(role, level), lit(self.role_end)
            )
            body = self.escape(text, level)
            identical = self.parse(concat(opening, body, lit(self.turn_end))) == source
            turn = struct(
                opening.alias("opening"),
                body.alias("body"),
                lit(level.value).alias("escaping"),
            )
            attempts.append(when(identical, turn))
        return coalesce(
            *attempts,
            raise_error("A turn does not survive this template, even fully escaped"),
        )

    def masked_text(self, rendered: Column, loss_spans: Column) -> Column:
        """All text under the loss mask, unescaped, with nothing between the spans."""

        def under_spans(data: Column) -> Column:
            return transform(
                loss_spans,
                lambda span: self.unescape(
                    data.substr(span.byte_start + 1, span.byte_length).cast("string")
                ),
            )

        # Passing the bytes through a one-element array converts the text once, and not once per span.
        return array_join(
            flatten(transform(array(rendered.cast("binary")), under_spans)), ""
        )

    @property
    def _escapable(self) -> list[str]:
        return [_BACKSLASH, *sorted({control[0] for control in self.controls})]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    The result has ``conv_id``, ``part``, ``section``, ``text``, ``loss_spans`` and the heaviest ``escaping`` used. A
    conversation is one row as long as its turns are numbered from 0 to below ``turns_per_part``. It goes on in further
    parts, and a part that repeated or missing numbers overfill is cut into sections. So no row holds more turns than
    that, and the texts in order of part and section are the whole conversation. The spans mark each text of
    ``loss_role`` in its row, from zero: ``start`` and ``length`` in code points, and likewise in UTF-8 bytes.

    A null role or text is empty, and texts of any length are kept whole. Turns without a number come last, in a part
    that is null. Ties are ordered by role and text, and repeated rows repeat. Rows without a ``conv_id`` form one
    conversation. An empty table gives no rows.
    """
    fields = [
        make_valid_utf8(coalesce(col(name), lit(""))).alias(name)
        for name in ("role", "text")
    ]
    rows = turns.select(
        "conv_id", expr(f"turn div {turns_per_part} AS part"), "turn", *fields
    )
    order = Window.partitionBy(*_ROW_KEY).orderBy("turn", "role", "text")
    # Numbering first puts the one shuffle ahead of the rendering, so that each text crosses the network once.
    numbered = _with_sections(rows, turns_per_part).withColumn(
        "place", row_number().over(order)
    )
    rendered = numbered.withColumn("turn", template.render(col("role"), col("text")))
    whole = concat("turn.opening", "turn.body", lit(template.turn_end))
    before = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = []
    for unit, size in (("", length), ("byte_", octet_length)):
        start = coalesce(F.sum(size(whole)).over(before), lit(0)) + size("turn.opening")
        bounds += [
            start.cast("int").alias(f"{unit}start"),
            size("turn.body").alias(f"{unit}length"),
        ]
    placed = rendered.withColumns(
        {"text": whole, "span": when(col("role") == loss_role, struct(*bounds))}
    )
    return placed.groupBy(*_ROW_KEY).agg(
        array_join(sort_array(collect_list(struct("place", "text")))["text"], "").alias(
            "text"
        ),
        sort_array(collect_list("span")).alias("loss_spans"),
        F.max("turn.escaping").alias("escaping"),
    )


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read the output of :func:`format_conversations` back, and sum up each conversation to compare with its source.

    ``turns_sha256`` covers role, newline, text and newline of each of the ``n_turns`` parsed turns. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the mask, and ``formatted_chars`` counts the rendered code points. A
    digest cannot be put together from parts, so the few conversations that have several are gathered here.
    """
    part = struct(
        isnull("part").alias("unnumbered"),
        "part",
        "section",
        template.parse(col("text")).alias("turns"),
        template.masked_text(col("text"), col("loss_spans")).alias("loss"),
    )
    chars = length("text").cast("long")
    split = (
        formatted.groupBy(col("conv_id").alias("split_id")).count().filter("count > 1")
    )
    split = materialize(split, "long-conversations")
    is_split = col("conv_id").eqNullSafe(col("split_id"))
    single = formatted.join(split, is_split, "left_anti").select(
        "conv_id", array(part), chars
    )
    gathered = formatted.join(split, is_split, "left_semi").groupBy("conv_id")
    gathered = gathered.agg(sort_array(collect_list(part)), F.sum(chars))
    whole = single.union(gathered).toDF("conv_id", "parts", "formatted_chars")
    turns = flatten("parts.turns")
    loss = array_join("parts.loss", "")
    lines = transform(
        turns, lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return whole.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss).cast("long").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _with_sections(rows: DataFrame, most_turns: int) -> DataFrame:
    """Add ``section``, which is 0 in a part of at most ``most_turns``, and rises every so many turns in the others."""
    part = struct("conv_id", "part")
    sizes = rows.groupBy(part.alias("crowded")).count()
    crowded = materialize(sizes.filter(col("count") > most_turns), "crowded")
    is_crowded = part == col("crowded")
    uncut = rows.withColumn("section", lit(0).cast("long"))
    if crowded.isEmpty():
        return uncut
    cut = add_position(
        rows.join(crowded, is_crowded, "left_semi"), rows.columns, "section"
    )
    cut = cut.withColumn("section", expr(f"section div {most_turns}"))
    return uncut.join(crowded, is_crowded, "left_anti").unionByName(cut)


def _escape_character(character: str) -> str:
    return f"{_BACKSLASH}u{ord(character):04x}"


def _escape_regex(text: str) -> str:
    return "".join(
        rf"\x{ord(character):02x}" if character in punctuation else character
        for character in text
    )


def _regex_alternation(texts: Iterable[str]) -> str:
    return "|".join(map(_escape_regex, texts))
