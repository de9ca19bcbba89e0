"""Heuristic text quality filters, evaluated in order and short-circuiting on the first failure.

A word is a run of characters other than ASCII whitespace, and null text has no words. All rules are
row-level Spark expressions, so applying them to a corpus requires no shuffle.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.llm.arrays import bind_once, total
from isotick.llm.corpus import null_to_empty
from isotick.sources.workspace import materialize

log = logging.getLogger(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

SAMPLE_ROWS = 2000
# Timing differences below this threshold are measurement noise.
MIN_COST_SECONDS = 0.005


def text_counts(text: Column) -> Column:
    """Return a struct of the counts that the quality rules are based on."""
    text = null_to_empty(text)

    def build_counts(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": _count_word_chars(words),
            "n_symbols": _count_matches(text, SYMBOL_PATTERN),
            "n_dup_lines": bind_once(_non_blank_lines(text), _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return bind_once(_words(text), build_counts)


def is_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def is_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words.cast("long")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_word_chars(words: Column) -> Column:
    return F.length(F.concat_ws("", words))


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, including their first occurrences.

    Comparing n-gram hashes rules out duplicates in most texts. For the rest, the n-grams
    themselves are sorted so that duplicates are adjacent.
    """
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", ngram_at(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(ngrams, index + offset)["words"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered(duplicate_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return F.least(
                start - F.get(duplicate_starts, index - 1), F.lit(WINDOW_WORDS)
            )

        return total(F.transform(duplicate_starts, count_newly_covered))

    hashes = F.transform(starts, lambda start: F.xxhash64(ngram_at(start)))
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(bind_once(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            bind_once(
                bind_once(
                    F.sort_array(F.transform(starts, to_ngram_struct)),
                    find_duplicate_starts,
                ),
                count_covered,
            )
        )
    )


def _has_consecutive_repeats(text: Column, words: Column) -> Column:
    repeats = F.filter(words, lambda word, index: word == F.get(words, index - 1))
    return F.size(repeats) > 0.3 * F.size(words)


def _is_mostly_uppercase(text: Column, words: Column) -> Column:
    return _count_matches(text, r"\p{Lu}{2,}") > 0.5 * F.size(words)


def _has_few_alphabetic_words(text: Column, words: Column) -> Column:
    return _count_matches(text, r"\p{L}[^\x20\x09-\x0D]*") < 0.6 * F.size(words)


def _has_abnormal_word_length(text: Column, words: Column) -> Column:
    return bind_once(
        F.try_divide(_count_word_chars(words), F.size(words)),
        lambda mean: ~mean.between(2, 15),
    )


def _has_many_duplicate_lines(text: Column, words: Column) -> Column:
    return bind_once(
        _non_blank_lines(text),
        lambda lines: _count_duplicates(lines) > 0.5 * F.size(lines),
    )


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` takes a text and its word array; a null result counts as a pass."""

    name: str
    rejects: Callable[[Column, Column], Column]


BASE_RULES = (
    Rule("short", lambda text, words: is_short(F.size(words))),
    Rule(
        "repetitive",
        lambda text, words: is_repetitive(F.size(words), _count_repeated_words(words)),
    ),
)
STYLE_RULES = (
    Rule(
        "symbols",
        lambda text, words: _count_matches(text, SYMBOL_PATTERN) > 0.1 * F.size(words),
    ),
    Rule("repeated_lines", _has_many_duplicate_lines),
    Rule("stutter", _has_consecutive_repeats),
    Rule("shouting", _is_mostly_uppercase),
    Rule("few_letters", _has_few_alphabetic_words),
    Rule("word_length", _has_abnormal_word_length),
)
RULES = BASE_RULES + STYLE_RULES


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and runtime in seconds, measured on a sample."""

    rule: Rule
    rejected: float
    cost: float


def estimate_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` texts, excluding the shared word-splitting cost."""
    texts = documents.select(null_to_empty("text").alias("text"))
    fraction = min(1.0, sample_rows / max(texts.count(), 1))
    sample = materialize(
        texts.sample(fraction, seed=0).hint("rebalance"), "rule-sample"
    )

    def profile_rule(rule: Rule) -> tuple[float, float]:
        is_rejected = first_failed_rule(F.col("text"), [rule]).isNotNull()
        rejection_rate = sample.agg(F.avg(is_rejected.cast("int")))
        start_time = time.perf_counter()
        return rejection_rate.first()[0] or 0.0, time.perf_counter() - start_time

    baseline_rule = Rule("splitting", lambda text, words: F.size(words) < 0)
    measurements = [
        profile_rule(rule) for rule in (baseline_rule, *rules, baseline_rule)
    ]
    baseline_seconds = min(seconds for _, seconds in measurements)
    return [
        RuleEstimate(
            rule, rejection_rate, max(seconds - baseline_seconds, MIN_COST_SECONDS)
        )
        for rule, (rejection_rate, seconds) in zip(rules, measurements[1:])
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost, which is optimal for independent rules."""
    ranked = sorted(
        estimates,
        key=lambda estimate: (-estimate.rejected / estimate.cost, estimate.cost),
    )
    for estimate in ranked:
        log.info(
            "rule %s rejects %.1f%% in %.3f s",
            estimate.rule.name,
            100 * estimate.rejected,
            estimate.cost,
        )
    return [estimate.rule for estimate in ranked]


def first_failed_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects the text, or null. Later rules are not evaluated."""
    text = null_to_empty(text)

    def evaluate_rules(words: Column) -> Column:
        failures = (F.when(rule.rejects(text, words), rule.name) for rule in rules)
        return F.coalesce(*failures, F.lit(None).cast("string"))

    return bind_once(_words(text), evaluate_rules)


def keep_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the documents that pass every rule, preserving all columns.

    Sampling affects only the rule order, never the result. Null and empty texts count as too
    short. Rows are evaluated independently, so duplicate rows are either all kept or all dropped.
    """
    ordered_rules = order_rules(estimate_rules(documents, rules, sample_rows))
    return documents.filter(first_failed_rule(F.col("text"), ordered_rules).isNull())
