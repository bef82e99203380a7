"""Line-level cleaning: rules remove individual lines, and documents that lose too much text are rejected.

All logic uses built-in, row-level expressions, so no text is shuffled and no Python runs on executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.expressions import WORD, let, split_words

SYMBOL = r"[#*$%&|<>]"
# Markup characters, and runs of exclamation or question marks.
NOISE = r"[#*$%&<>{}=~^]+|[!?]{2,}"
# Terminal punctuation, plus the closing quotes and brackets that may follow it.
SENTENCE_ENDS = ".!?:;…。！？؟।\"'”’»)]"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR = r"[|›·•]| [»>] "
MENU_ENTRIES = (
    "home",
    "menu",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "back to top",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)
WHITE_SPACE = " \t\n\x0b\f\r"
LINE_RULES = ("navigation", "boilerplate", "punctuation")
# Repetition is detected over sliding windows of 2**WINDOW_DOUBLINGS words.
WINDOW_DOUBLINGS = 3


@dataclass(frozen=True)
class RuleSettings:
    """Rule thresholds. The boilerplate and terminal punctuation checks apply only to short lines."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_loss_percent: int = 40
    max_noise_percent: int = 10
    short_line_chars: int = 100
    fragment_chars: int = 30
    menu_entry_chars: int = 25


def clean_lines(
    docs: DataFrame, *passthrough_cols: str, rules: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return each row's `doc_id` and `passthrough_cols` with its quality metrics, filter flags and cleaned text.

    n_words, word_chars, n_symbols   counts of words, code points in words, and markup characters
    n_dup_lines                      lines that contain a word and duplicate an earlier line
    n_repeat_words                   words inside 8-word windows that occur more than once in the text
    base_failed                      too few words, or too many repeated words
    <rule>_lines                     lines removed by each of `LINE_RULES`, attributed to the first match
    cleaned_text                     the remaining lines, unchanged and in order
    kept                             not `base_failed`, and no more than `max_loss_percent` of the text removed

    Rows are evaluated independently, so duplicates and rows with a null id also get a result. Null
    text is treated as empty and fails. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # The generator blocks predicate pushdown, which would evaluate these expressions a second time.
    evaluated = docs.select(
        "doc_id",
        *passthrough_cols,
        F.explode(F.array(_evaluate_text(text, rules))).alias("found"),
    )
    word_metrics = F.col("found.words")
    line_metrics = F.col("found.lines")
    is_repetitive = (
        100 * word_metrics.n_repeat_words
        > rules.max_repeat_percent * word_metrics.n_words
    )
    base_failed = (word_metrics.n_words < rules.min_words) | is_repetitive
    removed_chars = F.col("found.n_chars") - F.length(line_metrics.cleaned_text)
    return evaluated.select(
        "doc_id",
        *passthrough_cols,
        "found.words.*",
        "found.n_symbols",
        "found.lines.*",
        base_failed.alias("base_failed"),
        (
            ~base_failed
            & (100 * removed_chars <= rules.max_loss_percent * F.col("found.n_chars"))
        ).alias("kept"),
    )


def first_violated_rule(line: Column, rules: RuleSettings = RuleSettings()) -> Column:
    """Return the name of the first rule that a line violates, or null. Blank lines pass all rules."""

    def match_rules(trimmed: Column, n_chars: Column) -> Column:
        n_separators = F.regexp_count(trimmed, F.lit(MENU_SEPARATOR))
        is_menu = let(
            n_separators,
            lambda count: (count >= 2)
            & (n_chars <= rules.menu_entry_chars * (count + 1)),
        )
        is_short = n_chars <= rules.short_line_chars
        is_noisy = (
            100 * (n_chars - F.length(F.regexp_replace(trimmed, NOISE, "")))
            > rules.max_noise_percent * n_chars
        )
        is_fragment = (n_chars <= rules.fragment_chars) & ~F.lit(
            SENTENCE_ENDS
        ).contains(F.right(trimmed, F.lit(1)))
        return (
            F.when(
                is_menu
                | is_short
                & trimmed.rlike(rf"(?i)^({_build_alternation_regex(MENU_ENTRIES)})$"),
                "navigation",
            )
            .when(
                is_short
                & trimmed.rlike(f"(?i){_build_alternation_regex(BOILERPLATE_PHRASES)}"),
                "boilerplate",
            )
            .when(is_noisy | is_fragment, "punctuation")
        )

    def check_trimmed_line(trimmed: Column) -> Column:
        return let(
            F.length(trimmed).cast("bigint"),
            lambda n_chars: match_rules(trimmed, n_chars),
        )

    return let(F.btrim(line, F.lit(WHITE_SPACE)), check_trimmed_line)


def _evaluate_text(text: Column, rules: RuleSettings) -> Column:
    return F.struct(
        F.length(text).cast("bigint").alias("n_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        let(split_words(text), _word_metrics).alias("words"),
        let(F.split(text, "\n"), lambda lines: _line_metrics(lines, rules)).alias(
            "lines"
        ),
    )


def _word_metrics(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
        let(_window_hashes(words), _count_words_in_repeats)
        .cast("bigint")
        .alias("n_repeat_words"),
    )


def _line_metrics(lines: Column, rules: RuleSettings) -> Column:
    lines_with_words = F.filter(lines, lambda line: line.rlike(WORD))
    n_dup_lines = let(
        lines_with_words, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )

    def summarise(violations: Column) -> Column:
        def count_violations(rule: str) -> Column:
            return (
                F.size(F.filter(violations, lambda name: name == rule))
                .cast("bigint")
                .alias(f"{rule}_lines")
            )

        valid_lines = F.zip_with(
            lines, violations, lambda line, violation: F.when(violation.isNull(), line)
        )
        return F.struct(
            n_dup_lines.cast("bigint").alias("n_dup_lines"),
            *map(count_violations, LINE_RULES),
            F.array_join(valid_lines, "\n").alias("cleaned_text"),
        )

    return let(
        F.transform(lines, lambda line: first_violated_rule(line, rules)), summarise
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window by combining two adjacent windows of half its length."""

    def combine_halves(halves: Column, step: int) -> Column:
        count = F.greatest(F.size(halves) - step, F.lit(0))
        return F.zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, step + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    def make_combiner(step: int) -> Callable[[Column], Column]:
        return lambda halves: combine_halves(halves, step)

    windows = words
    for level in range(WINDOW_DOUBLINGS):
        windows = let(windows, make_combiner(2**level))
    return windows


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Most texts have none, so the sort is usually skipped."""
    window_size = 2**WINDOW_DOUBLINGS

    def find_duplicate_positions(ordered: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            return (F.get(ordered, i - 1).digest == window.digest) | (
                F.get(ordered, i + 1).digest == window.digest
            )

        return F.sort_array(F.filter(ordered, has_duplicate).place)

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(F.lit(window_size), pos - F.get(positions, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    indexed = F.transform(
        windows,
        lambda digest, pos: F.struct(digest.alias("digest"), pos.alias("place")),
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        let(let(F.sort_array(indexed), find_duplicate_positions), count_covered_words),
    ).otherwise(0)


def _build_alternation_regex(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases))
