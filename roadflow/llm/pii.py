"""PII detection using regex formats and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Context patterns are built from the
words around each mention of a seed or other identifier-like token. Patterns and values form a bipartite graph
that is scored iteratively, as in Agichtein and Gravano, "Snowball" (2000): a pattern's confidence is based on the
fraction of its distinct values that are known, and a value takes the confidence of its best pattern. Values
labeled in one iteration support new patterns in the next. Every mention of a labeled value becomes a span.

Offsets are zero-based code point positions with exclusive ends. Texts are scanned once, without truncation, and
never shuffled. IDs may be null or duplicated, extra columns are ignored regardless of name, and empty input
produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.llm.columns import let, null_to_empty, prefix_sums, total, words
from roadflow.llm.staging import stage
from roadflow.operators.common import salted_join

LEARNED_PREFIX = "like_"

_CONTEXT_CHARS = 80
_MIN_IDENTIFIER_LENGTH = 6
# A run of letters, digits and separators that contains a digit or an @, excluding trailing separators.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9_.@%+/-])(?=[\p{L}_.%+/-]*+[0-9@])[\p{L}0-9_.@%+/-]*[\p{L}0-9]"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    luhn_sum = total(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight)
    )
    return F.length(_extract_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


class PiiFormat(NamedTuple):
    """A regex ``pattern`` applied to texts that match the ``hint`` prefilter; matches must pass ``check``."""

    hint: str
    pattern: str
    check: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long tokens.
PII_FORMATS = {
    "email": PiiFormat(
        "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": PiiFormat(
        r"\.[0-9]++\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
    ),
    "card": PiiFormat("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": PiiFormat(
        r"\+[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}
_CANDIDATE_FORMAT = PiiFormat(
    "[0-9@]",
    _IDENTIFIER_PATTERN,
    lambda value: F.length(value) >= _MIN_IDENTIFIER_LENGTH,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrapping settings. A pattern is trusted once it reaches ``min_support`` and ``min_confidence`` for a kind.

    ``smoothing`` is a pseudocount of unknown values added to every pattern. ``max_turns`` caps the number of
    iterations, and thus a value's distance from a seed, to limit semantic drift.
    """

    min_confidence: float = 0.7
    min_support: int = 3
    smoothing: float = 1.0
    max_turns: int = 3


class PiiFindings(NamedTuple):
    documents: DataFrame
    patterns: DataFrame


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> PiiFindings:
    """Return each document's PII spans, and the trusted patterns with their kind, support and confidence.

    ``documents`` has one row per input row: ``doc_id`` and ``spans`` of ``start``, ``end``, ``kind`` and
    ``learned``, sorted by start and then by :data:`PII_FORMATS` order. Each format yields its leftmost
    non-overlapping matches. Learned spans never overlap another span and are named after the kind they
    resemble, e.g. ``like_phone``. Null or empty texts have no spans. Duplicate rows do not affect scores.
    ``seeds`` optionally supplies additional known identifiers in ``value`` and ``kind`` columns.
    """
    scanned_docs = stage(
        docs.select(
            "doc_id", let(null_to_empty("text"), _extract_mentions).alias("mentions")
        ).withColumn("row", F.monotonically_increasing_id())
    )
    mentions = stage(
        _drop_overlapping_candidates(scanned_docs.select("row", F.inline("mentions")))
        .withColumn(
            "patterns", _build_context_patterns(F.col("before"), F.col("after"))
        )
        .drop("before", "after")
    )
    matches = mentions.filter("kind IS NOT NULL")
    seed_values = matches.select("value", "kind")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value", "kind").dropna())
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    labels, patterns = _propagate_labels(stage(edges), seed_values, bootstrap)

    candidates = mentions.filter("kind IS NULL").select("row", "start", "end", "value")
    learned = salted_join(candidates, labels, "value").withColumn(
        "kind", F.concat(F.lit(LEARNED_PREFIX), "kind")
    )
    format_index = F.array_position(F.lit(list(PII_FORMATS)), F.col("kind"))
    span = F.struct("start", "end", "kind", (format_index == 0).alias("learned"))
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct("start", format_index.alias("place"), span.alias("span"))
        )
    )
    columns = ("row", "start", "end", "kind")
    spans = (
        matches.select(*columns)
        .union(learned.select(*columns))
        .groupBy("row")
        .agg(sorted_spans.alias("found"))
    )
    documents = scanned_docs.select("row", "doc_id").join(spans, "row", "left")
    return PiiFindings(
        documents.select("doc_id", F.coalesce("found.span", F.array()).alias("spans")),
        patterns,
    )


def _extract_mentions(text: Column) -> Column:
    """Extract matches for every PII format, plus candidate identifiers with a null kind."""
    matches = (
        _extract_matches(text, kind, fmt)
        for kind, fmt in (*PII_FORMATS.items(), (None, _CANDIDATE_FORMAT))
    )
    return F.when(text.rlike(_CANDIDATE_FORMAT.hint), F.concat(*matches))


def _extract_matches(text: Column, kind: str | None, fmt: PiiFormat) -> Column:
    """Extract a format's valid matches, deriving offsets and context from the text between matches."""

    def build_mentions(values: Column, gaps: Column) -> Column:
        def to_mention(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                F.lit(kind).cast("string").alias("kind"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.filter(
            F.transform(prefix_sums(lengths), to_mention),
            lambda mention: fmt.check(mention["value"]),
        )

    matches = F.regexp_extract_all(text, F.lit(fmt.pattern), 0)
    splits = F.split(text, fmt.pattern)
    mentions = let(
        matches, lambda values: let(splits, lambda gaps: build_mentions(values, gaps))
    )
    return F.when(text.rlike(fmt.hint), mentions).otherwise(F.array())


def _drop_overlapping_candidates(mentions: DataFrame) -> DataFrame:
    """Drop candidates that overlap a PII format match."""
    doc_window = Window.partitionBy("row")
    is_format_match = F.col("kind").isNotNull()
    last_end = F.max(F.when(is_format_match, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(is_format_match, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = ((last_end > F.col("start")) | (next_start < F.col("end"))).eqNullSafe(
        True
    )
    return (
        mentions.withColumn("overlaps", overlaps)
        .filter(is_format_match | ~F.col("overlaps"))
        .drop("overlaps")
    )


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build left-unigram, left-bigram and surrounding-word patterns, normalizing case and numbers."""
    left, right = (
        words(F.regexp_replace(F.lower(context), "[0-9]+", "0"))
        for context in (before, after)
    )
    last = F.try_element_at(left, F.lit(-1))
    second_last = F.try_element_at(left, F.lit(-2))
    patterns = F.array(
        F.concat(last, F.lit(" X")),
        F.concat(second_last, F.lit(" "), last, F.lit(" X")),
        F.concat(last, F.lit(" X "), F.get(right, 0)),
    )
    return F.filter(patterns, lambda pattern: pattern.rlike(r"[\p{L}&&[^X]]"))


def _propagate_labels(
    edges: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Alternately score patterns and values until no new values are labeled or ``max_turns`` is reached."""
    if bootstrap.max_turns < 1:
        raise ValueError("max_turns must be at least 1")

    def select_best_labels(candidates: DataFrame) -> DataFrame:
        best = F.max(F.struct("confidence", "kind")).alias("best")
        return stage(
            candidates.groupBy("value")
            .agg(best)
            .select("value", "best.kind", "best.confidence")
        )

    pattern_degrees = edges.groupBy("pattern").agg(F.count("*").alias("reach"))
    graph = stage(
        salted_join(
            edges,
            pattern_degrees.filter(F.col("reach") >= bootstrap.min_support),
            "pattern",
        )
    )
    labels = select_best_labels(seeds.withColumn("confidence", F.lit(1.0)))
    confidence = F.round(
        F.sum("confidence") / (F.max("reach") + bootstrap.smoothing), 9
    )
    is_trusted = (F.col("support") >= bootstrap.min_support) & (
        F.col("confidence") >= bootstrap.min_confidence
    )
    for _ in range(bootstrap.max_turns):
        patterns = stage(
            salted_join(graph, labels, "value")
            .groupBy("pattern", "kind")
            .agg(F.count("*").alias("support"), confidence.alias("confidence"))
            .filter(is_trusted)
        )
        candidates = salted_join(graph, patterns, "pattern").select(*labels.columns)
        previous_labels = labels
        labels = select_best_labels(labels.union(candidates))
        if labels.count() == previous_labels.count():
            break
    return labels, patterns
