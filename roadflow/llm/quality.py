"""Text quality rules, with failures recorded as a bitmask per document.

Text metrics are expensive, so they are computed once into a ledger table that holds the metrics and one bit
per failed rule. A policy is a named mask over those bits. Evaluating another policy or running a rule
ablation only reads the ledger, not the texts.

A null or empty text has no words and fails ``too_few_words``. Every input row produces one ledger row,
even with a null or duplicate ID. Texts are never truncated, extra columns are ignored regardless of name,
and empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    whitespace_to_spaces,
    total,
    words,
)
from roadflow.operators.common import with_pushdown_barrier

REPEAT_WINDOW = 8
_HALF_WINDOWS = [1, 2, 4]

# Failure condition for each rule. A rule's position determines its bit, and stored ledgers depend on it:
# append new rules at the end, and change a threshold by adding a new rule and policy.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "few_lettered_words": "100 * n_lettered_words < 60 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "tiny_vocabulary": "n_distinct_words * n_distinct_words < n_words",
    "unfinished_lines": "100 * n_finished_lines < 30 * n_lines",
    "under_fifty_words": "n_words < 50",
    "stuttering": "100 * n_echo_words > 30 * n_words",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned rule set. A document is rejected if it fails any of the rules."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask)

    def accepts(self) -> Column:
        return self.violations() == 0


BASE = QualityPolicy("base-1", ("too_few_words", "repeated_passages"))
STANDARD = QualityPolicy(
    "standard-1",
    (
        *BASE.rules,
        "many_symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "few_lettered_words",
        "shouting",
        "tiny_vocabulary",
        "stuttering",
    ),
)
STRICT = QualityPolicy(
    "strict-1", (*STANDARD.rules, "unfinished_lines", "under_fifty_words")
)


def ledger(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the ``key``, quality metrics and ``failure_bits`` for each ``text``, without a shuffle.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``word_chars`` counts the
    code points in words, ``n_dup_lines`` the lines that duplicate an earlier one, and ``n_repeat_words`` the
    words covered by repeated 8-grams, including the first occurrence.
    """
    metrics = docs.select(
        key, let(null_to_empty("text"), _compute_text_metrics).alias("measured")
    )
    failures = (
        F.when(F.expr(cond), RULE_BITS[name]).otherwise(0).cast("long")
        for name, cond in RULES.items()
    )
    return (
        with_pushdown_barrier(metrics, "measured")
        .select(key, "measured.*")
        .withColumn(
            "failure_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), failures)
        )
    )


def apply_policy(ledger_df: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag, ``policy`` version and ``failed_rules`` to each ledger row."""
    failed = (
        F.when(policy.violations().bitwiseAND(bit) != 0, name)
        for name, bit in RULE_BITS.items()
    )
    return ledger_df.withColumns(
        {
            "kept": policy.accepts(),
            "policy": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed),
        }
    )


def filter_by_policy(docs: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Return the documents that pass the policy, preserving all columns."""
    ledger_df = ledger(docs.select(F.struct("*").alias("doc"), "text"), key="doc")
    return ledger_df.filter(policy.accepts()).select("doc.*")


def ablations(ledger_df: DataFrame, *policies: QualityPolicy) -> DataFrame:
    """Compute the effect of toggling each ``rule`` individually in each ``policy``.

    ``n_failing`` counts documents that fail the rule, and ``n_rejected`` those the unmodified policy rejects.
    ``n_changed`` and ``words_changed`` count the documents whose verdict would flip and their words.
    ``implied_bits`` is the bitmask of rules failed by every document that fails this rule.
    """
    failure_counts = ledger_df.groupBy("failure_bits").agg(
        F.count("*").alias("n"), F.sum("n_words").alias("words")
    )
    policy_rule_pairs = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(name).alias("rule"),
            F.lit(name in policy.rules).alias("in_policy"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(bit).cast("long").alias("bit"),
        )
        for policy in policies or (STANDARD,)
        for name, bit in RULE_BITS.items()
    ]
    flips_verdict = "(failure_bits & (mask | bit)) = bit"
    return (
        failure_counts.select("*", F.inline(F.array(*policy_rule_pairs)))
        .groupBy("policy", "rule", "in_policy")
        .agg(
            F.expr("sum(if((failure_bits & bit) <> 0, n, 0)) AS n_failing"),
            F.expr("sum(if((failure_bits & mask) <> 0, n, 0)) AS n_rejected"),
            F.expr(f"sum(if({flips_verdict}, n, 0)) AS n_changed"),
            F.expr(f"sum(if({flips_verdict}, words, 0)) AS words_changed"),
            F.expr(
                "bit_and(failure_bits) FILTER (WHERE (failure_bits & bit) <> 0) AS implied_bits"
            ),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(tokens: Column, hashes: Column, lines: Column) -> Column:
        n_non_alpha = F.regexp_count(
            F.concat(F.lit(" "), whitespace_to_spaces(text)),
            F.lit(r" [^\p{L} ]++(?![^ ])"),
        )
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens, hashes),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
            "n_echo_words": F.size(
                F.filter(hashes, lambda word_hash, i: word_hash == F.get(hashes, i - 1))
            ),
            "n_lettered_words": F.size(tokens) - n_non_alpha,
            "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}++", "")),
            "n_lines": F.size(lines),
            "n_finished_lines": F.regexp_count(
                text, F.lit(r"""[.!?"'。][\x20\x09\x0B-\x0D]*+(?:\n|\z)""")
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def compute_from_tokens(tokens: Column) -> Column:
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        word_hashes = F.transform(tokens, lambda word: F.xxhash64(word))
        return let(
            word_hashes,
            lambda hashes: let(
                non_blank_lines, lambda lines: build_metrics(tokens, hashes, lines)
            ),
        )

    return let(words(text), compute_from_tokens)


def _count_repeated_words(tokens: Column, hashes: Column) -> Column:
    """Count words in repeated n-grams. Strings are compared only for duplicate hashes, and most texts have none."""
    n_ngrams = F.size(tokens) - REPEAT_WINDOW + 1
    low_mask = 2**32 - 1

    def combine_hashes(acc: Column, width: Column) -> Column:
        """Return hashes for n-grams of twice the width, or null where an n-gram would run past the end."""
        shifted = F.slice(acc, width + 1, F.size(acc))
        return F.zip_with(
            acc,
            shifted,
            lambda left, right: F.call_function("shiftleft", left, width).bitwiseXOR(
                right
            ),
        )

    def build_ngram(start: Column) -> Column:
        ngram_tokens = (tokens[start + offset] for offset in range(REPEAT_WINDOW))
        return F.struct(
            F.concat_ws(" ", *ngram_tokens).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    def count_from_hashes(ngram_hashes: Column) -> Column:
        # Pack each n-gram's start index into the low 32 bits of its hash, since primitives sort fastest.
        packed_hashes = F.transform(
            ngram_hashes,
            lambda ngram_hash, start: ngram_hash.bitwiseAND(~low_mask) + start,
        )
        candidates = _filter_duplicated_items(
            packed_hashes, lambda packed: F.shiftright(packed, 32)
        )
        starts = F.transform(
            candidates, lambda packed: packed.bitwiseAND(low_mask).cast("int")
        )
        duplicates = _filter_duplicated_items(
            F.transform(starts, build_ngram), lambda ngram: ngram["text"]
        )
        exact_count = let(F.sort_array(duplicates["start"]), count_covered_words)
        return F.when(
            F.size(F.array_distinct(ngram_hashes)) < n_ngrams, exact_count
        ).otherwise(0)

    all_ngram_hashes = F.slice(
        F.aggregate(F.lit(_HALF_WINDOWS), hashes, combine_hashes), 1, n_ngrams
    )
    return F.when(n_ngrams > 1, let(all_ngram_hashes, count_from_hashes)).otherwise(0)


def _filter_duplicated_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` occurs more than once. Sorting the items must also order them by ``key``."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            ),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
