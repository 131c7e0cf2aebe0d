"""Render conversations as training text with round-trip validation. Uses only DataFrame functions.

    transcript = begin, { opening token of a role, body, closing token of that role }

Each transcript is rendered, parsed with this grammar and compared with its source turns. On a mismatch, it is
rendered again at the next escape level. Text that does not conflict with the template is left unchanged.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finishline.llm.documents import select_with_barrier, null_to_empty
from finishline.llm.runs import persist_result
from finishline.operators.ordered import running_totals
from finishline.operators.skew import (
    collapse_duplicates,
    expand_duplicates,
    lookup_join,
)

TURNS_PER_PART = 1024
_Replacements = Sequence[tuple[str, str]]


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _replace_all(text: Column, replacements: _Replacements) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])),
        replacements,
        text,
    )


def _escape_control_token(token: str) -> str:
    """Replace the first character of a control token with its numeric character reference."""
    return f"&#{ord(token[0])};{token[1:]}"


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry)), key
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Chat control tokens: ``begin``, an opening and closing token per role, and a fallback pair for ``other`` roles.

    For a role not listed in ``roles``, the turn body starts with the role name and a newline.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("<<SYS>>", "<</SYS>>"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other: tuple[str, str] = ("[ROLE]", "[/ROLE]")

    def _controls(self) -> list[str]:
        tokens = {
            self.begin,
            *self.other,
            *(token for pair in self.roles.values() for token in pair),
        }
        return sorted(tokens, key=lambda token: (-len(token), token))

    def escape_levels(self) -> list[_Replacements]:
        """Return the replacements per escape level: none, control tokens, then control tokens and the escape prefix."""
        token_escapes = [
            (token, _escape_control_token(token)) for token in self._controls()
        ]
        return [
            [],
            token_escapes,
            [("&#", _escape_control_token("&#")), *token_escapes],
        ]

    def unescape(self, body: Column) -> Column:
        """Restore the original text of a turn body, regardless of its escape level."""
        replacements = [
            (escaped, plain) for plain, escaped in reversed(self.escape_levels()[-1])
        ]
        replacements.insert(0, (_escape_control_token("\n"), "\n"))
        return _bind(
            body,
            lambda text: F.when(
                text.contains("&#"), _replace_all(text, replacements)
            ).otherwise(text),
        )

    def _closer(self, role: Column) -> Column:
        return F.coalesce(
            _lookup({name: pair[1] for name, pair in self.roles.items()}, role),
            F.lit(self.other[1]),
        )

    def render(self, turns: Column, escapes: _Replacements = ()) -> Column:
        """Render an array of turns, each a struct of ``role`` and ``text``, as a transcript."""

        def render_turn(turn: Column) -> Column:
            role_name = _replace_all(
                turn["role"], [*escapes, ("\n", _escape_control_token("\n"))]
            )
            known_opener = _lookup(
                {role: pair[0] for role, pair in self.roles.items()}, turn["role"]
            )
            opener = F.coalesce(
                known_opener, F.concat(F.lit(self.other[0]), role_name, F.lit("\n"))
            )
            return F.concat(
                opener, _replace_all(turn["text"], escapes), self._closer(turn["role"])
            )

        return F.concat(
            F.lit(self.begin), F.array_join(F.transform(turns, render_turn), "")
        )

    def _read_turn(self, segment: Column, closer: Column) -> Column:
        """Parse a turn from ``segment`` (opening token and body) and its closing token. Returns null on a mismatch."""
        role_name = F.substring_index(
            segment.substr(F.lit(len(self.other[0]) + 1), F.length(segment)), "\n", 1
        )
        header_specs = [
            (opener, F.lit(role), F.lit(len(opener)))
            for role, (opener, _) in self.roles.items()
        ]
        header_specs.append(
            (
                self.other[0],
                self.unescape(role_name),
                len(self.other[0]) + F.length(role_name) + 1,
            )
        )
        matched_header = F.coalesce(
            *(
                F.when(
                    segment.startswith(opener),
                    F.struct(role.alias("role"), width.alias("width")),
                )
                for opener, role, width in sorted(
                    header_specs, key=lambda spec: -len(spec[0])
                )
            )
        )

        def build_turn(header: Column) -> Column:
            body = segment.substr(header["width"] + 1, F.length(segment))
            parsed_turn = F.struct(
                header["role"].alias("role"),
                self.unescape(body).alias("text"),
                header["width"].alias("opener_chars"),
                (F.length(segment) - header["width"]).alias("body_chars"),
                F.length(closer).alias("closer_chars"),
            )
            return F.when(
                (closer == self._closer(header["role"]))
                & (F.length(segment) >= header["width"]),
                parsed_turn,
            )

        return _bind(matched_header, build_turn)

    def parse(self, transcript: Column) -> Column:
        """Parse a transcript into turns, or return null if it is malformed. Every control token acts as a delimiter.

        Each turn has ``role`` and ``text``, and the lengths ``opener_chars``, ``body_chars`` and ``closer_chars``.
        """

        def parse_turns(segments: Column) -> Column:
            turn_segments = F.filter(segments, lambda _, index: index % 2 == 1)
            closers = F.filter(
                segments, lambda _, index: (index % 2 == 0) & (index > 0)
            )
            has_begin_token = F.get(segments, 0) == self.begin
            parsed = F.zip_with(
                turn_segments,
                closers,
                lambda segment, closer: self._read_turn(segment, closer),
            )
            return _bind(
                parsed,
                lambda turns: F.when(
                    has_begin_token & F.forall(turns, lambda turn: turn.isNotNull()),
                    turns,
                ),
            )

        return _bind(
            F.split(transcript, f"(?={'|'.join(map(re.escape, self._controls()))})"),
            parse_turns,
        )

    def round_trip(self, turns: Column) -> Column:
        """Return ``formatted``, ``parsed`` and ``escape_level`` for the lowest level at which ``turns`` round-trips."""

        def try_escape_level(level: int, escapes: _Replacements) -> Column:
            def validate(formatted: Column, parsed: Column) -> Column:
                matches_source = (
                    F.transform(
                        parsed, lambda turn: _make_turn(turn["role"], turn["text"])
                    )
                    == turns
                )
                fields = (
                    formatted.alias("formatted"),
                    parsed.alias("parsed"),
                    F.lit(level).alias("escape_level"),
                )
                return F.when(matches_source, F.struct(*fields))

            return _bind(
                self.render(turns, escapes),
                lambda formatted: _bind(
                    self.parse(formatted), lambda parsed: validate(formatted, parsed)
                ),
            )

        attempts = (
            try_escape_level(level, escapes)
            for level, escapes in enumerate(self.escape_levels())
        )
        return F.coalesce(
            *attempts,
            F.raise_error(
                "the chat template is ambiguous: no escaping makes it read back"
            ),
        )


def _loss_spans(parsed: Column, offset: int, trained_roles: Sequence[str]) -> Column:
    """Return the zero-based ``start`` and the ``length``, in code points, of each turn body for ``trained_roles``."""

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + turn["opener_chars"]
        span = F.struct(start.alias("start"), turn["body_chars"].alias("length"))
        is_trained_role = turn["role"].isin(list(trained_roles))
        spans = F.when(is_trained_role, F.array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return F.struct(
            (start + turn["body_chars"] + turn["closer_chars"]).alias("at"),
            spans.alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        parsed,
        F.struct(F.lit(offset).alias("at"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate
) -> Column:
    """Return the text covered by a transcript's loss spans, unescaped and concatenated without separators."""
    bodies = F.transform(
        loss_spans, lambda span: formatted.substr(span["start"] + 1, span["length"])
    )
    unescaped = F.transform(bodies, lambda body: template.unescape(body))
    return F.array_join(unescaped, "")


def _split_conversations(df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each row's ``part`` index within its conversation and the total number of ``parts``.

    Only conversations longer than ``turns_per_part`` need row numbers. Their rows are range-partitioned with duplicates
    collapsed, which avoids skew even if all rows share a turn number or are identical.
    """
    long_conversations = persist_result(
        df.groupBy("conversation").count().filter(F.col("count") > turns_per_part)
    )
    single_part_columns = {"part": F.lit(0), "parts": F.lit(1)}
    if long_conversations.isEmpty():
        return df.withColumns(single_part_columns)
    part_counts = long_conversations.select(
        "conversation",
        F.ceil(F.col("count") / turns_per_part).cast("int").alias("parts"),
    )
    df = lookup_join(
        df, part_counts, ["conversation"], "left", sizes=long_conversations
    )
    partitioned_df = collapse_duplicates(
        df.filter("parts IS NOT NULL")
    ).repartitionByRange("conversation", "turn")
    partitioned_df = persist_result(
        partitioned_df.withColumns(
            {"range": F.spark_partition_id(), "through": F.col("copies")}
        )
    )
    cumulative_df = running_totals(
        partitioned_df, ["conversation"], ["turn"], F.col("range"), {"through": F.sum}
    )
    part = F.floor((F.col("number") - 1) / turns_per_part).cast("int").alias("part")
    split_df = expand_duplicates(cumulative_df, ["conversation"], "through").select(
        *df.columns, part
    )
    return (
        df.filter("parts IS NULL")
        .withColumns(single_part_columns)
        .unionByName(split_df)
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as transcripts with a loss mask.

    Returns ``conv_id``, ``part``, ``parts``, ``formatted``, ``loss_spans`` and ``escape_level``. Each conversation
    yields one transcript, regardless of turn numbering, unless it exceeds ``turns_per_part`` rows. It is then split
    into parts of up to that size to bound task memory; ``part`` is the zero-based index and ``parts`` the total.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are all rendered. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    content = null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    sortable_turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", *content
    )
    keyed_df = turns.select(
        F.struct("conv_id").alias("conversation"), sortable_turn.alias("turn")
    )
    sorted_turns = F.transform(
        F.sort_array(F.collect_list("turn")),
        lambda turn: _make_turn(turn["role"], turn["text"]),
    )
    parts_df = (
        _split_conversations(keyed_df, turns_per_part)
        .groupBy("conversation", "part", "parts")
        .agg(sorted_turns.alias("turns"))
    )

    validated = template.round_trip(F.col("turns")).alias("checked")
    conv_id = F.col("conversation.conv_id").alias("conv_id")
    return select_with_barrier(
        parts_df, conv_id, F.col("part"), F.col("parts"), validated
    ).select(
        "conv_id",
        "part",
        "parts",
        "checked.formatted",
        _loss_spans(F.col("checked.parsed"), len(template.begin), trained_roles).alias(
            "loss_spans"
        ),
        "checked.escape_level",
    )
