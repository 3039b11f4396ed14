"""Chat formatting for turns made of typed parts: text, images, audio and documents.

A visitor defines how each part type is handled. Text is written to the formatted string with the template's
control strings escaped. Attachments become numbered placeholders. Their URIs and expanded token counts are
stored in separate columns, as is the loss mask. Formatting requires a single shuffle.

Text is never truncated, extra columns are ignored regardless of name, and empty input produces empty output.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.columns import let, null_to_empty, words

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
    "tokens": "bigint",
}
ATTACHMENT_TYPES = ("image", "audio", "document")

_PLACEHOLDER_START, _PLACEHOLDER_END = "<|", "|>"


def part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct from a subset of :data:`PART_FIELDS`. Omitted fields are null."""
    values = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


def text_turns(turns: DataFrame) -> DataFrame:
    """Convert each turn's ``text`` column into a ``parts`` array with a single text part."""
    return turns.select(
        "conv_id",
        "turn",
        "role",
        F.array(part("text", text=F.col("text"))).alias("parts"),
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the control strings (``controls``) that are escaped to prevent injection.

    Escaping inserts a backslash after a control string's first character, even if backslashes are already
    there. This makes it reversible and leaves all other text unchanged.
    """

    turn_start: str = "<s>[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        reserved = {control[:1] for control in self._guarded} | {"\\", "\n"}
        if any(
            not re.match(r"[^\s\\].", control) or reserved & set(control[1:])
            for control in self._guarded
        ):
            raise ValueError(
                "a control needs a first character that occurs nowhere else in any control"
            )
        control_pattern = "|".join(map(re.escape, self.controls))
        markers = (self.turn_start, self.role_end, self.turn_end)
        if not all(
            re.fullmatch(rf"(?:(?:{control_pattern})\s*)+", marker)
            for marker in markers
        ):
            raise ValueError("markers must be made of controls and white space")
        if self.turn_end in self.turn_start + self.role_end:
            raise ValueError("the end of a turn must differ from its start")

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_starts(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, "(" + self._control_starts(r"\\") + r")\\", "$1")

    @property
    def _guarded(self) -> tuple[str, ...]:
        return (*self.controls, _PLACEHOLDER_START)

    def _control_starts(self, required_escape: str) -> str:
        """Build a regex matching a control string's first character, allowing backslashes before the rest."""
        return "|".join(
            rf"\Q{text[0]}\E(?={required_escape}\\*+\Q{text[1:]}\E)"
            for text in self._guarded
        )


@dataclass(frozen=True)
class PartVisitor:
    """Computes the expanded token count of each part type. Override a ``visit_`` method for another model.

    An explicit ``tokens`` value takes precedence; otherwise text uses its word count. Attachments of unknown
    size default to one standard image, clip or page. Null parts and unknown types are treated as text.
    """

    patch_pixels: int = 14
    standard_pixels: int = 336
    tokens_per_second: int = 25
    standard_seconds: int = 30
    tokens_per_page: int = 256

    def visit(self, content: Column) -> Column:
        """Normalize a part to a struct of ``type``, ``text``, ``uri`` and ``tokens``."""
        result = self.visit_text(content)
        for name in ATTACHMENT_TYPES:
            result = F.when(
                content["type"] == name, getattr(self, f"visit_{name}")(content)
            ).otherwise(result)
        return result

    def visit_text(self, content: Column) -> Column:
        return _build_part_struct(
            "text", content, F.size(words(null_to_empty(content["text"])))
        )

    def visit_image(self, content: Column) -> Column:
        patch_cols, patch_rows = (
            F.ceil(
                _positive_or_default(content[dimension], self.standard_pixels)
                / self.patch_pixels
            )
            for dimension in ("width", "height")
        )
        return _build_part_struct("image", content, patch_cols * patch_rows)

    def visit_audio(self, content: Column) -> Column:
        seconds = _positive_or_default(content["seconds"], self.standard_seconds)
        return _build_part_struct(
            "audio", content, F.ceil(seconds * self.tokens_per_second)
        )

    def visit_document(self, content: Column) -> Column:
        return _build_part_struct(
            "document",
            content,
            _positive_or_default(content["pages"], 1).cast("long")
            * self.tokens_per_page,
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Collection[str] = ("assistant",),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Apply the chat template to turns with the columns ``conv_id``, ``turn``, ``role`` and ``parts``.

    Returns one row per ``conv_id`` and ``segment``. A segment covers ``turns_per_segment`` consecutive turn
    numbers, so a very long conversation does not end up in one row or task. Each row has ``n_turns``, the
    ``formatted`` string, the ``loss_spans`` covering the text of ``trained_roles``, the ordered
    ``attachments``, and the ``expanded_tokens`` of all parts. Offsets are zero-based and end-exclusive, in
    code points and in bytes. Parts within a turn are separated by newlines.

    Null turn numbers sort last, ties are broken by role and content, and duplicate rows remain separate
    turns. Null roles, null text and missing parts are treated as empty. Rows with a null ``conv_id`` form
    one conversation.
    """
    keys = ["conv_id", "segment"]
    turn_window = Window.partitionBy(*keys).orderBy(
        F.col("turn").asc_nulls_last(), "role", "parts"
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("place", "index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    parts = F.when(
        F.size("parts") > 0,
        F.transform("parts", lambda content: visitor.visit(content)),
    )
    exploded_df = (
        turns.select(
            "conv_id",
            F.floor(F.col("turn") / turns_per_segment).alias("segment"),
            "turn",
            null_to_empty("role").alias("role"),
            parts.otherwise(F.array(visitor.visit_text(part("text")))).alias("parts"),
        )
        .withColumns(
            {"place": F.row_number().over(turn_window), "n_parts": F.size("parts")}
        )
        .select(
            *keys,
            "place",
            "role",
            "n_parts",
            F.posexplode("parts").alias("index", "part"),
        )
    )

    is_attachment = F.col("part.type") != "text"
    turn_header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    placeholder = F.format_string(
        f"{_PLACEHOLDER_START}%s_%d{_PLACEHOLDER_END}", "part.type", "number"
    )
    rendered_df = exploded_df.withColumn(
        "number", F.count_if(is_attachment).over(running_window)
    ).withColumns(
        {
            "lead": F.when(F.col("index") == 0, turn_header).otherwise("\n"),
            "body": F.when(is_attachment, placeholder).otherwise(
                template.escape(F.col("part.text"))
            ),
            "trail": F.when(
                F.col("index") == F.col("n_parts") - 1, template.turn_end
            ).otherwise(""),
        }
    )
    rendered_part = F.concat("lead", "body", "trail")
    offsets = {}
    for prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        end = F.sum(length_fn(rendered_part)).over(running_window) - length_fn("trail")
        offsets |= {f"{prefix}start": end - length_fn("body"), f"{prefix}end": end}

    def collect_ordered(value: Column, condition: Column) -> Column:
        item = F.struct("place", "index", value.alias("value"))
        return F.sort_array(F.collect_list(F.when(condition, item)))["value"]

    attachment = F.struct(
        "number", "part.type", "part.uri", "part.tokens", "start", "end"
    )
    return (
        rendered_df.withColumns(offsets)
        .groupBy(*keys)
        .agg(
            F.max("place").cast("long").alias("n_turns"),
            F.concat_ws("", collect_ordered(rendered_part, F.lit(True))).alias(
                "formatted"
            ),
            collect_ordered(
                F.struct(*offsets), ~is_attachment & F.col("role").isin(*trained_roles)
            ).alias("loss_spans"),
            collect_ordered(attachment, is_attachment).alias("attachments"),
            F.sum("part.tokens").alias("expanded_tokens"),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted string into each turn's unescaped ``role`` and ``text``, preserving placeholders."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(
            F.substr(turn, F.lit(len(template.turn_start) + 1)),
            rf"\Q{template.role_end}\E",
            2,
        )
        return let(
            role_and_text,
            lambda fields: F.struct(
                template.unescape(fields[0]).alias("role"),
                template.unescape(fields[1]).alias("text"),
            ),
        )

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{template.turn_end}\E"), ""), parse_turn
    )


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss mask span."""

    def extract_span(encoded: Column, span: Column) -> Column:
        start = span["byte_start"].cast("int")
        end = span["byte_end"].cast("int")
        return template.unescape(
            F.substring(encoded, start + 1, end - start).cast("string")
        )

    return let(
        formatted.cast("binary"),
        lambda encoded: F.transform(spans, lambda span: extract_span(encoded, span)),
    )


def audit_conversations(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of the content a trainer would read from the formatted segments.

    ``turns_sha256`` covers each turn's role and text, both newline-terminated. ``loss_chars`` and
    ``loss_sha256`` cover the text of the loss spans, concatenated without separators. A digest cannot be
    computed in parallel, so unlike formatting this processes each whole conversation in a single task.
    """
    turns = parse_turns(F.col("formatted"), template)
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_texts = extract_loss_texts(F.col("formatted"), F.col("loss_spans"), template)
    segment_content = F.struct(
        F.col("segment").isNull(),
        "segment",
        F.concat_ws("", lines).alias("spoken"),
        F.concat_ws("", loss_texts).alias("trained"),
    )
    return (
        segments.withColumn("turns", turns)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sort_array(F.collect_list(segment_content)).alias("read"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.sum(F.size("attachments")).alias("n_attachments"),
            F.sum("expanded_tokens").alias("expanded_tokens"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(concat_ws('', read.spoken), 256) AS turns_sha256",
            "bigint(length(concat_ws('', read.trained))) AS loss_chars",
            "sha2(concat_ws('', read.trained), 256) AS loss_sha256",
            "formatted_chars",
            "n_attachments",
            "expanded_tokens",
        )
    )


def _positive_or_default(size: Column, default: int) -> Column:
    return F.when((size > 0) & (size < 2**31), size).otherwise(default)


def _build_part_struct(
    part_type: str, content: Column, estimated_tokens: Column
) -> Column:
    return F.struct(
        F.lit(part_type).alias("type"),
        null_to_empty(content["text"]).alias("text"),
        content["uri"].alias("uri"),
        F.coalesce(content["tokens"], estimated_tokens).cast("long").alias("tokens"),
    )
