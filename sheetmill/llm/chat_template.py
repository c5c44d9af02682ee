"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    lit,
    regexp_extract_all,
    replace,
    transform,
)

from sheetmill.llm.chat_layouts import with_canonical_turns, merge_conversation_records
from sheetmill.llm.tasks import apply_arrow_udf

_RENDERED_TYPE = (
    "struct<text:string,loss_spans:array<struct<start:bigint,length:bigint>>>"
)
_SPAN_ARROW_TYPE = pa.struct({"start": pa.int64(), "length": pa.int64()})
_RENDERED_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "loss_spans": pa.list_(_SPAN_ARROW_TYPE)}
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that formats a turn as ``opening``, role, newline, text, ``closing``, newline.

    In roles and text, a backslash is escaped as ``\0``, the opening delimiter as ``\1`` and the
    closing delimiter as ``\2``. In roles, a newline is also escaped as ``\3``. The escaping is
    reversible and prevents content from injecting a turn.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    loss_roles: Collection[str] = ("assistant",)

    def __post_init__(self):
        # Ensure a delimiter can't be formed by escaping or across a text boundary.
        first_chars = self.opening[:1] + self.closing[:1]
        other_chars = self.opening[1:] + self.closing[1:]
        if (
            self.opening.startswith(self.closing)
            or self.closing.startswith(self.opening)
            or set(first_chars) & set(f"{other_chars}0123")
            or set(first_chars + other_chars) & set("\\\n")
        ):
            raise ValueError(
                "markers must differ, and start with a character they don't repeat"
            )

    def render(self, turns: Column | str) -> Column:
        """Render turns as a struct of ``text`` and ``loss_spans`` (zero-based, in code points).

        One span covers the text of each turn in ``loss_roles``. Null turns produce an empty string.
        """
        return apply_arrow_udf(
            lambda batch: pa.array(
                map(self._rendered, batch.to_pylist()), _RENDERED_ARROW_TYPE
            ),
            _RENDERED_TYPE,
            turns,
        )

    def parse(self, text: Column | str) -> Column:
        """Parse rendered text into turns, returning null for null input."""

        def extract_group(group: int) -> Column:
            def unescape(part: Column) -> Column:
                for code, control in reversed(list(enumerate(self._controls))):
                    part = replace(part, lit(f"\\{code}"), lit(control))
                return part

            turn_pattern = rf"(?s)\Q{self.opening}\E([^\n]*+)\n(.*?)\Q{self.closing}\E"
            return transform(
                regexp_extract_all(text, lit(turn_pattern), group), unescape
            )

        return arrays_zip(
            extract_group(1).alias("role"), extract_group(2).alias("text")
        )

    def loss_text(self, text: Column | str, loss_spans: Column | str) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def extract_loss_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
            rows = map(self.masked_text, texts.to_pylist(), spans.to_pylist())
            return pa.array(rows, pa.string())

        return apply_arrow_udf(extract_loss_text, "string", text, loss_spans)

    def masked_text(self, text: str | None, spans: list[dict] | None) -> str:
        """Compute :meth:`loss_text` for a single row."""
        span_texts = (
            (text or "")[span["start"] : span["start"] + span["length"]]
            for span in spans or ()
        )
        return "".join(map(self._unescape, span_texts))

    @property
    def _controls(self) -> tuple[str, ...]:
        return "\\", self.opening, self.closing, "\n"

    def _rendered(self, turns: list[dict] | None) -> dict:
        parts, spans, offset = [], [], 0
        for turn in filter(None, turns or ()):
            header = f"{self.opening}{_escape(turn['role'], self._controls)}\n"
            body = _escape(turn["text"], self._controls[:-1])
            if turn["role"] in self.loss_roles:
                spans.append({"start": offset + len(header), "length": len(body)})
            parts.append(f"{header}{body}{self.closing}\n")
            offset += len(parts[-1])
        return {"text": "".join(parts), "loss_spans": spans}

    def _unescape(self, text: str) -> str:
        return re.sub(r"\\([0-3])", lambda match: self._controls[int(match[1])], text)


def format_conversations(
    records_df: DataFrame,
    template: ChatTemplate | None = None,
    part_positions: int = 1024,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``position`` and a JSON ``payload`` to training text.

    Returns ``conv_id``, ``part``, ``text``, ``loss_spans`` and ``n_unread``. A conversation with
    positions in ``[0, part_positions)`` produces one row. For longer ones, concatenate the parts in
    order, nulls last, to get the full text. See :func:`with_canonical_turns` and
    :func:`merge_conversation_records` for how malformed rows, nulls and duplicates are handled.
    """
    canonical_df = with_canonical_turns(
        records_df.select("conv_id", "position", "payload")
    )
    parts_df = merge_conversation_records(canonical_df, part_positions)
    rendered_df = parts_df.withColumn(
        "rendered", (template or ChatTemplate()).render("turns")
    )
    return rendered_df.select("conv_id", "part", "rendered.*", "n_unread")


def _escape(text: str | None, controls: Iterable[str]) -> str:
    text = text or ""
    for code, control in enumerate(controls):
        text = text.replace(control, f"\\{code}")
    return text
