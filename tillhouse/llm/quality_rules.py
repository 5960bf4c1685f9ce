"""Quality rules that compare a document with its language profile, using only Spark's built-in functions.

Each text is described by two histograms: its character classes and its counts of the language's most common words.
Each is compared with the language-wide histogram by Jensen-Shannon distance, which ranges from 0 to 1.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    wrap_rows_in_struct,
    let,
    expand_struct_once,
    text_or_empty,
    split_words,
)
from tillhouse.operators.joins import size_aware_join
from tillhouse.operators.rows import top_per_key
from tillhouse.session import materialize

# Most text is lowercase or caseless letters and whitespace. The rest is uppercase, digits, punctuation or symbols.
_COMMON_CHAR_PATTERN = r"[a-z\s\p{Ll}\p{Lm}\p{Lo}\p{M}]+"
_RARE_CHAR_PATTERNS = (r"[\p{Lu}\p{Lt}]+", r"\p{N}+", r"[\p{P}&&[^#%&*@/\\_]]+")
_NUM_CHAR_CLASSES = len(_RARE_CHAR_PATTERNS) + 3
_UNKNOWN_LANGUAGE = ""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. The maximum distances apply to long texts.

    Short texts deviate from their language profile through sampling noise alone, so the limits are relaxed by
    ``noise_allowance`` times the expected noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.3
    max_word_distance: float = 0.2
    noise_allowance: float = 1.25
    min_reference_words: int = 2_000


def build_language_profiles(docs: DataFrame, num_common_words: int = 24) -> DataFrame:
    """Build a profile per ``lang``: its ``common`` words, their counts plus a remainder, and character class counts.

    Words are lowercased. Alphabetic words rank first, and ties are broken lexicographically. Documents without a
    language share a separate profile. Both scans use map-side aggregation before the shuffle.
    """
    texts = docs.select(_language(), text_or_empty())
    word_counts = (
        texts.select("lang", F.explode(split_words(F.lower("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    order_by = [
        F.col("word").rlike(r"^[\p{L}\p{M}]+\z").desc(),
        F.desc("count"),
        "word",
    ]
    ranked = top_per_key(word_counts, ["lang"], order_by, num_common_words, "rank")
    top_words = ranked.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
    )

    metrics = texts.select(
        "lang", expand_struct_once(let(split_words(F.col("text")), _size_metrics))
    )
    char_counts = F.array(*[F.sum(F.col("chars")[i]) for i in range(_NUM_CHAR_CLASSES)])
    totals = metrics.groupBy("lang").agg(
        F.sum("n_words").alias("all_words"), char_counts.alias("char_counts")
    )
    return materialize(
        totals.join(top_words, "lang").select(
            "lang",
            F.col("top.word").alias("common"),
            _append_remainder(F.col("top.count"), F.col("all_words")).alias(
                "word_counts"
            ),
            "char_counts",
        )
    )


def assess_quality(
    docs: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and flags over each row's full ``text``, preserving duplicate rows.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by a repeated trigram. ``base_failed`` is true if there are too few words or too many repeats; a null text has no
    words. ``kept`` also requires both distances to be within their thresholds. A distance is null, and passes its
    check, if the text is empty or its language profile has too few words. The word distance is also null if the
    language is unknown.
    """
    return (
        _evaluate_rules(docs, profiles, thresholds)
        .select("row.doc_id", "*")
        .drop("row")
    )


def filter_by_quality(
    docs: DataFrame,
    profiles: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all their columns."""
    return _evaluate_rules(docs, profiles, thresholds).filter("kept").select("row.*")


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the Jensen-Shannon distance between two histograms, or null if either is empty."""

    def normalize(histogram: Column) -> Column:
        return let(
            _array_sum(histogram),
            lambda total: F.transform(
                histogram, lambda count: F.try_divide(count, total)
            ),
        )

    def divergence_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(F.try_divide(2 * p, p + q)) / 2)

    terms = F.zip_with(
        normalize(counts),
        normalize(other_counts),
        lambda p, q: divergence_term(p, q) + divergence_term(q, p),
    )
    return F.sqrt(
        F.abs(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
    )


def _evaluate_rules(
    docs: DataFrame, profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    valid_profiles = profiles.filter(
        _array_sum(F.col("word_counts")) >= thresholds.min_reference_words
    )
    (size_bytes,) = valid_profiles.agg(
        F.zeroifnull(F.sum(4 * F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    rows = size_aware_join(
        wrap_rows_in_struct(docs, _language(), text_or_empty()),
        valid_profiles,
        "lang",
        "left",
        size_bytes,
    )
    metrics = rows.select(
        "row",
        "lang",
        "word_counts",
        "char_counts",
        expand_struct_once(let(split_words(F.col("text")), _text_metrics)),
    )

    def is_within_threshold(
        distance_col: str, threshold: float, histogram_col: str
    ) -> Column:
        sampling_noise = F.try_divide(
            F.size(histogram_col) - 1,
            8 * math.log(2) * _array_sum(F.col(histogram_col)),
        )
        return F.coalesce(
            F.col(distance_col) ** 2
            <= threshold**2 + thresholds.noise_allowance * sampling_noise,
            F.lit(True),
        )

    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    word_distance = jensen_shannon_distance(F.col("uses"), F.col("word_counts"))
    scored = metrics.select("*", "sizes.*").withColumns(
        {
            "base_failed": (n_words < thresholds.min_words) | is_repetitive,
            "char_distance": jensen_shannon_distance(
                F.col("chars"), F.col("char_counts")
            ),
            "word_distance": F.when(F.col("lang") != _UNKNOWN_LANGUAGE, word_distance),
        }
    )
    passes_rules = (
        ~F.col("base_failed")
        & is_within_threshold("char_distance", thresholds.max_char_distance, "chars")
        & is_within_threshold("word_distance", thresholds.max_word_distance, "uses")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "row",
        *count_cols,
        "base_failed",
        passes_rules.alias("kept"),
        "char_distance",
        "word_distance",
    )


def _language() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(_UNKNOWN_LANGUAGE)).alias(
        "lang"
    )


def _size_metrics(words: Column) -> Column:
    def build_metrics(word_chars: Column, rare_chars: Column) -> Column:
        rare_counts = [
            F.length(rare_chars) - F.length(F.regexp_replace(rare_chars, pattern, ""))
            for pattern in _RARE_CHAR_PATTERNS
        ]
        class_counts = F.array(
            F.length("text") - word_chars,
            word_chars - F.length(rare_chars),
            *rare_counts,
        )
        char_histogram = _append_remainder(class_counts, F.length("text"))
        return F.struct(
            _array_size(words).alias("n_words"),
            word_chars.alias("word_chars"),
            char_histogram.alias("chars"),
        )

    word_chars = F.length(F.array_join(words, "")).cast("long")
    rare_chars = F.regexp_replace("text", _COMMON_CHAR_PATTERN, "")
    return let(
        word_chars,
        lambda bound_word_chars: let(
            rare_chars,
            lambda bound_rare_chars: build_metrics(bound_word_chars, bound_rare_chars),
        ),
    )


def _text_metrics(words: Column) -> Column:
    non_blank_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    return F.struct(
        _size_metrics(words).alias("sizes"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(
            non_blank_lines,
            lambda lines: _array_size(lines) - _array_size(F.array_distinct(lines)),
        ).alias("n_dup_lines"),
        _count_repeated_words(words).alias("n_repeat_words"),
        _common_word_histogram(words).alias("uses"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicates adjacent, so this takes O(n log n)."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_next(index: Column) -> Column:
            trigram = sorted_trigrams[index]
            next_trigram = sorted_trigrams[index + 1]
            return (
                (trigram["2"] == next_trigram["2"])
                & (trigram["1"] == next_trigram["1"])
                & (trigram["0"] == next_trigram["0"])
            )

        def get_word_positions(index: Column) -> Column:
            return F.array(
                *[
                    sorted_trigrams[index + pair_offset]["3"] + word_offset
                    for pair_offset in range(2)
                    for word_offset in range(3)
                ]
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(0), F.size(sorted_trigrams) - 2), equals_next
        )
        return _array_size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    num_trigrams = F.size(words) - 2
    trigrams = F.arrays_zip(
        *[F.slice(words, start, num_trigrams) for start in (1, 2, 3)],
        F.sequence(F.lit(1), num_trigrams),
    )
    return F.when(
        num_trigrams >= 2, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _common_word_histogram(words: Column) -> Column:
    def get_word_ranks(max_length: Column) -> Column:
        candidates = F.filter(words, lambda word: F.length(word) <= max_length)
        return F.array_remove(
            F.transform(
                candidates, lambda word: F.array_position("common", F.lower(word))
            ),
            0,
        )

    def build_histogram(ranks: Column) -> Column:
        return F.transform(
            "common",
            lambda _, index: _array_size(ranks)
            - _array_size(F.array_remove(ranks, index + 1)),
        )

    return _append_remainder(
        let(
            let(F.array_max(F.transform("common", F.length)), get_word_ranks),
            build_histogram,
        ),
        _array_size(words),
    )


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts,
        lambda bound_counts: F.array_append(
            bound_counts, total - _array_sum(bound_counts)
        ),
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def _array_size(items: Column) -> Column:
    return F.array_size(items).cast("long")
