"""Format conversations for training so that every turn round-trips through the parser. Uses only Spark SQL.

    conversation := turn*
    turn         := opening label separator body closing

Labels and bodies contain no markers. Within them, a backslash escapes the next character.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.columns import prevent_pushdown
from gustline.llm.documents import text_or_empty

PAGE_CHARS = 1024


class EscapeLevel(IntEnum):
    """The escaping a turn needs in order to round-trip. Each level includes the previous ones."""

    NONE = 0
    BACKSLASHES = 1
    MARKERS = 2
    ROLE = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the grammar's markers, the labels for known roles, and the role that the loss is computed on."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    labels: Mapping[str, str] = field(
        default_factory=lambda: {
            "system": "System",
            "user": "User",
            "assistant": "Assistant",
        }
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        delimiters = self.opening + self.separator + self.closing
        if min(map(len, [*self._markers, self.separator])) < 2 or "\\" in delimiters:
            raise ValueError(
                "a marker needs two characters to put a backslash between, and no backslash of its own"
            )
        if (
            delimiters.count(self.closing[0]) > 1
            or self.separator.count(self.separator[0]) > 1
        ):
            raise ValueError(
                "the closing and the separator must begin with a character that does not recur"
            )
        if len(set(self.labels.values())) < len(self.labels) or not all(
            map(str.isalnum, self.labels.values())
        ):
            raise ValueError("labels must be distinct words")

    def format(self, turns: DataFrame, turns_per_part: int | None = None) -> DataFrame:
        """Render rows of `conv_id`, `turn`, `role` and `text` as one row per conversation.

        Returns `conv_id`, `part`, the formatted `text`, its `loss_mask` (zero-based, end-exclusive code point
        spans) and the number of `escaped_turns`. Each turn is rendered with increasing escape levels until it
        round-trips through the parser. The full text is then checked the same way, and the job fails on a
        mismatch. Each output row must fit in memory: `turns_per_part` splits conversations at multiples of that
        turn number, which distributes a very long conversation across tasks.

        Null texts and roles are treated as empty, and texts are never truncated. Unknown roles are used as their
        own labels. Null turns sort last, ties are broken by role and rendered text, and duplicate rows become
        duplicate turns. Rows with a null id form one conversation. Other columns are ignored, and empty input
        produces empty output.
        """
        part = F.floor(F.col("turn") / turns_per_part) if turns_per_part else F.lit(0)
        role, text = (
            F.make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("role", "text")
        )
        normalized = turns.select(
            "conv_id", part.cast("bigint").alias("part"), "turn", role, text
        )
        turn_window = Window.partitionBy("conv_id", "part").orderBy(
            F.asc_nulls_last("turn"), "role", "rendered"
        )
        cumulative_length = F.sum(F.length("rendered")).over(
            turn_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = self._rendered(normalized).withColumn(
            "end", cumulative_length - len(self.closing)
        )
        sorted_turns = F.sort_array(
            F.collect_list(
                F.struct("end", "body_chars", "role", "checksum", "rendered")
            )
        )
        grouped = with_offsets.groupBy("conv_id", "part").agg(
            sorted_turns.alias("turns"),
            F.count_if(F.col("escaping") > 0).alias("escaped_turns"),
        )

        full_text = F.array_join("turns.rendered", "")
        is_valid = F.transform(
            self.parse(full_text), lambda turn: F.xxhash64(turn)
        ) == F.col("turns.checksum")
        loss_turns = F.filter("turns", lambda turn: turn.role == self.trained_role)
        mask = F.transform(
            loss_turns, lambda turn: _span(turn.end - turn.body_chars, turn.end)
        )
        validated = F.when(is_valid, full_text).otherwise(
            F.raise_error("a formatted conversation does not read back")
        )
        return grouped.select(
            "conv_id",
            "part",
            validated.alias("text"),
            mask.alias("loss_mask"),
            "escaped_turns",
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into turns (`role`, `text`). Malformed turns and truncated texts parse to null."""
        segments = F.split(formatted, re.escape(self.closing))
        turns = F.transform(
            F.slice(segments, 1, F.size(segments) - 1), self._parse_turn
        )
        return F.when(formatted.endswith(self.closing) | (formatted == ""), turns)

    @property
    def _markers(self) -> list[str]:
        return [self.opening.strip(), self.closing.strip()]

    def _parse_turn(self, segment: Column) -> Column:
        content = F.substr(segment, F.lit(len(self.opening) + 1))
        label = F.substring_index(content, self.separator, 1)
        body = F.substr(content, F.length(label) + len(self.separator) + 1)
        well_formed = segment.startswith(self.opening) & content.contains(
            self.separator
        )
        for marker in self._markers:
            well_formed &= ~content.contains(marker)
        role = F.coalesce(
            _map_lookup(label, {name: role for role, name in self.labels.items()}),
            unescape(label),
        )
        return F.when(
            well_formed, F.struct(role.alias("role"), unescape(body).alias("text"))
        )

    def _rendered(self, turns: DataFrame) -> DataFrame:
        """Render each turn with the lowest escape level that round-trips."""
        source_turn = F.struct("role", "text")

        def try_render(level: EscapeLevel) -> Column:
            label, body = self._escaped(F.col("role"), F.col("text"), level)
            rendered = F.concat(
                F.lit(self.opening),
                label,
                F.lit(self.separator),
                body,
                F.lit(self.closing),
            )
            result = F.struct(
                rendered.alias("rendered"),
                F.length(body).alias("body_chars"),
                F.lit(level.value).alias("escaping"),
            )
            return F.when(self.parse(rendered) == F.array(source_turn), result)

        first_valid_result = prevent_pushdown(F.coalesce(*map(try_render, EscapeLevel)))
        return turns.withColumn("outcome", first_valid_result).select(
            "conv_id",
            "part",
            "turn",
            "role",
            "outcome.*",
            F.xxhash64(source_turn).alias("checksum"),
        )

    def _escaped(
        self, role: Column, text: Column, level: EscapeLevel
    ) -> tuple[Column, Column]:
        fallback_label = role
        if level >= EscapeLevel.BACKSLASHES:
            text = _escape_backslashes(text)
        if level >= EscapeLevel.MARKERS:
            text = _escape_markers(text, self._markers)
        if level >= EscapeLevel.ROLE:
            # A trailing backslash is dropped on unescape, and distinguishes a role from a label of the same name.
            fallback_label = F.concat(
                _escape_markers(
                    _escape_backslashes(role), [*self._markers, self.separator]
                ),
                F.lit("\\"),
            )
        return F.coalesce(_map_lookup(role, self.labels), fallback_label), text


def unescape(escaped: Column) -> Column:
    """Remove backslash escaping from a label or body."""
    return F.when(
        escaped.contains("\\"), F.regexp_replace(escaped, r"(?s)\\(.?)", "$1")
    ).otherwise(escaped)


def with_loss_texts(formatted: DataFrame) -> DataFrame:
    """Add `loss_texts`: the unescaped substring of `text` for each span in `loss_mask`."""

    def extract_span(span: Column) -> Column:
        first, last = (
            F.floor(offset / PAGE_CHARS).cast("int")
            for offset in (span.start, span.end)
        )
        page_text = F.array_join(
            F.transform(
                F.sequence(first, last), lambda page: F.get("loss_texts", page)
            ),
            "",
        )
        return unescape(
            F.substr(page_text, span.start % PAGE_CHARS + 1, span.end - span.start)
        )

    # Locating a code point requires a scan from the start of the string, so split long texts into pages once.
    pages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)
    return formatted.withColumn("loss_texts", prevent_pushdown(pages)).withColumn(
        "loss_texts", F.transform("loss_mask", extract_span)
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _escape_backslashes(text: Column) -> Column:
    return F.replace(text, F.lit("\\"), F.lit("\\\\"))


def _escape_markers(text: Column, markers: list[str]) -> Column:
    """Insert a backslash after the first character of every marker, including overlapping ones."""
    pattern = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    )
    return F.regexp_replace(text, pattern, r"$0\\")


def _map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    entries = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(entries.cast("map<string,string>"), key)
