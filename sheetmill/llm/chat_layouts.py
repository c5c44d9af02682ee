"""Normalize JSON records in various prompt, instruction and message layouts to canonical turns.

A layout is a declarative mapping from fields to each role's text. It is selected by the record's
schema fingerprint, a hash of the nested field paths present. Only paths referenced by some layout
are hashed, so ids and other metadata don't affect the fingerprint. The conversion uses only
row-level Spark expressions.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exists,
    expr,
    flatten,
    lit,
    md5,
    nullif,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from sheetmill.operators.frames import select_with_pushdown_barrier


@dataclass(frozen=True)
class TurnRule:
    """A rule for one fixed-role turn, joining the non-empty texts at dotted paths with blank lines.

    An ``optional`` turn is omitted if its text is empty.
    """

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def required_paths(self) -> set[str]:
        """Return the paths that a record must contain."""
        return set() if self.optional else {self.paths[0]}

    def read(self, record: Column) -> Column:
        """Extract the record's turns using this rule."""
        text = concat_ws(
            "\n\n", *(nullif(_get_string(record, path), lit("")) for path in self.paths)
        )
        turns = F.array(_make_turn(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessagesRule:
    """A rule for one turn per element at the ``array`` path, or one per record if ``array`` is None.

    ``roles`` maps source roles to canonical ones. Text may be a list of parts, each with a ``text``.
    """

    array: str | None
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The paths that the rule reads."""
        prefix = f"{self.array}[]." if self.array else ""
        return prefix + self.role, prefix + self.text

    def required_paths(self) -> set[str]:
        """Return the paths that a record must contain."""
        return set(self.paths)

    def read(self, record: Column) -> Column:
        """Extract the record's turns using this rule."""

        def to_turn(message: Column) -> Column:
            role = _get_string(message, self.role)
            role_cases = (when(role == old, new) for old, new in self.roles.items())
            parts = transform(
                _get_array(message, self.text), lambda part: _get_string(part, "text")
            )
            text = coalesce(array_join(parts, ""), _get_string(message, self.text))
            return _make_turn(coalesce(*role_cases, role), text)

        return transform(
            _get_array(record, self.array) if self.array else F.array(record), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A named list of rules whose turns are concatenated in order."""

    name: str
    rules: Sequence[TurnRule | MessagesRule]

    @property
    def paths(self) -> set[str]:
        """All paths read by the layout's rules."""
        return {path for rule in self.rules for path in rule.paths}

    def fingerprints(self) -> list[str]:
        """Return a fingerprint for the required paths plus each subset of the optional paths."""
        required = set().union(*(rule.required_paths() for rule in self.rules))
        optional = sorted(self.paths - required)
        subsets = (
            subset
            for size in range(len(optional) + 1)
            for subset in combinations(optional, size)
        )
        return [_hash_paths(required.union(subset)) for subset in subsets]


_SYSTEM_RULE = TurnRule("system", ("system",), optional=True)

LAYOUTS = (
    Layout("messages", [_SYSTEM_RULE, MessagesRule("messages", "role", "content")]),
    Layout(
        "speakers",
        [
            _SYSTEM_RULE,
            MessagesRule(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout("dialogue", [MessagesRule("dialogue.turns", "author.role", "body.text")]),
    Layout("single_turn", [MessagesRule(None, "role", "text")]),
    Layout(
        "completion",
        [
            _SYSTEM_RULE,
            TurnRule("user", ("prompt",)),
            TurnRule("assistant", ("completion",)),
        ],
    ),
    Layout(
        "response",
        [
            _SYSTEM_RULE,
            TurnRule("user", ("prompt",)),
            TurnRule("assistant", ("response",)),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_RULE,
            TurnRule("user", ("instruction", "input")),
            TurnRule("assistant", ("output",)),
        ],
    ),
    Layout(
        "question",
        [TurnRule("user", ("question", "context")), TurnRule("assistant", ("answer",))],
    ),
)


def with_canonical_turns(
    records_df: DataFrame,
    payload_col: str = "payload",
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns from the JSON in ``payload_col``.

    All rows are kept, and existing columns with these names are replaced. Null-valued fields still
    count towards the fingerprint, and a null role or text becomes an empty string. ``layout`` and
    ``turns`` are null if the payload is null, isn't valid JSON, matches no layout, or is rejected by
    Spark's variant parser (for example, for a string of over 20 million characters).
    """
    layout_fingerprints = [layout.fingerprints() for layout in layouts]
    if len(set().union(*layout_fingerprints)) < sum(map(len, layout_fingerprints)):
        raise ValueError("two layouts match the same fields")
    record = col("record")
    fingerprint = col("fingerprint")
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    present_paths = concat_ws(
        "\n", *(when(_has_path(record, path), path) for path in known_paths)
    )

    parsed_df = select_with_pushdown_barrier(
        records_df, [struct("*").alias("row")], record=try_parse_json(payload_col)
    )
    fingerprinted_df = select_with_pushdown_barrier(
        parsed_df, ["row", "record"], fingerprint=md5(present_paths)
    )
    name_cases, turn_cases = [], []
    for layout, fingerprints in zip(layouts, layout_fingerprints):
        is_match = fingerprint.isin(fingerprints)
        name_cases.append(when(is_match, layout.name))
        turn_cases.append(
            when(is_match, concat(*(rule.read(record) for rule in layout.rules)))
        )
    row = (
        col("row")
        .withField("fingerprint", fingerprint)
        .withField("layout", coalesce(*name_cases))
        .withField("turns", coalesce(*turn_cases))
    )
    return fingerprinted_df.select(row.alias("row")).select("row.*")


def merge_conversation_records(
    canonical_df: DataFrame, part_positions: int
) -> DataFrame:
    """Merge ``turns`` by ``conv_id`` and ``part``; ``n_unread`` counts records with null turns.

    Each part spans ``part_positions`` values of ``position``, so a very long conversation is never
    collected in a single task. Records are ordered by position, with ties broken by their turns.
    Null positions form a null part, duplicates are kept, and null ids form a single conversation.
    """
    part = expr(
        f"(position - pmod(position, {part_positions})) div {part_positions} AS part"
    )
    parsed_record = when(col("turns").isNotNull(), struct("position", "turns"))
    return canonical_df.groupBy("conv_id", part).agg(
        flatten(sort_array(collect_list(parsed_record))["turns"]).alias("turns"),
        count_if(col("turns").isNull()).alias("n_unread"),
    )


def _hash_paths(paths: Iterable[str]) -> str:
    return hashlib.md5(
        "\n".join(sorted(paths)).encode(), usedforsecurity=False
    ).hexdigest()


def _has_path(value: Column, path: str) -> Column:
    array_path, _, element_path = path.partition("[].")
    if element_path:
        return exists(
            _get_array(value, array_path), lambda item: _has_path(item, element_path)
        )
    return try_variant_get(value, f"$.{path}", "variant").isNotNull()


def _get_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _get_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
