"""Quality filters based on repetition counts and histogram distances from a language profile.

All logic uses Spark SQL expressions. Fitting takes two aggregation scans; evaluation is a single
projection over broadcast profiles, with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    median,
    octet_length,
    pmod,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tabulant.functions.columns import bind, evaluate_once
from tabulant.llm.documents import (
    WHITESPACE,
    unique_column_name,
    text_or_empty,
    with_fields,
)
from tabulant.sources.tables import create_local_df

REPEAT_WINDOW = 5

_SHORT_WORD_CHARS = 5
_WORD_BUCKETS = 2048
_SYMBOLS = r"#*$%&|<>"
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Uppercase letters, digits and prose punctuation. Together with plain letters, whitespace and a
# catch-all class, these make up the bins of the character histogram.
_MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:?'\"()\p{Pd}\p{Pi}\p{Pf}、。，")
_NUM_CLASSES = len(_MARKED_CLASSES) + 3
_PROFILES_SCHEMA = """array<struct<class_shares: array<double>, common_words: array<string>,
                            word_shares: array<double>, longest: int>>"""


@dataclass(frozen=True)
class LanguageProfile:
    """Reference character class and word distributions for one language."""

    lang: str | None
    class_shares: Sequence[float]
    common_words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Distances are Jensen-Shannon distances from 0 to 1.

    The distance between a profile and a text with no common words depends on the total frequency
    of those words in the language. The word threshold is therefore a fraction of that distance,
    given by ``max_word_distance_share``.

    The histogram checks require at least ``min_histogram_chars`` characters and
    ``min_histogram_words`` words, respectively. To account for sampling noise in short texts, each
    threshold is relaxed by its noise allowance times the expected divergence for that word count.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.2
    max_word_distance_share: float = 0.5
    min_histogram_chars: int = 50
    min_histogram_words: int = 50
    class_noise_allowance: float = 2.0
    word_noise_allowance: float = 1.25


def fit_profiles(
    docs: DataFrame, common_words: int = 20, min_words: int = 10
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` value from all its texts with at least ``min_words`` words.

    Class shares are medians across documents, making them robust to outliers. Word shares cover
    the ``common_words`` most frequent words, ranking alphabetic words first and breaking ties in
    code point order. There is no limit on the number of languages. Unlabelled rows get a profile
    only if no row has a label.
    """
    min_words_pattern = (
        rf"^[{WHITESPACE}]*+(?:[^{WHITESPACE}]++[{WHITESPACE}]*+){{{min_words}}}"
    )
    texts = docs.select("lang", "text").filter(
        col("text").rlike(min_words_pattern) & (col("text") != "")
    )

    text = col("text")
    without_whitespace = replace(regexp_replace(text, r"[\x09-\x0D]", ""), lit(" "))
    counts = bind(
        octet_length(text) - octet_length(without_whitespace),
        partial(_class_counts, text),
    )
    histograms = texts.select("lang", evaluate_once(counts).alias("counts"))
    class_counts = [col("counts")[i] for i in range(_NUM_CLASSES)]
    # Rounding leaves at most 1,001 distinct values, bounding the exact median's aggregation state.
    shares = (F.round(count / sum(class_counts), 3) for count in class_counts)
    language_stats = (
        histograms.groupBy("lang")
        .agg(F.count("*").alias("rows"), array(*map(median, shares)).alias("medians"))
        .orderBy(col("lang").isNull(), desc("rows"), "lang")
        .collect()
    )
    language_stats = [
        row for row in language_stats if row.lang is not None
    ] or language_stats
    if not language_stats:
        return []

    word_shares = _common_words(
        texts, [row.lang for row in language_stats], common_words
    )
    return [
        LanguageProfile(
            lang,
            _normalize(medians),
            list(word_shares[lang]),
            list(word_shares[lang].values()),
        )
        for lang, _, medians in language_stats
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and the pass/fail flag ``kept`` to each row.

    - ``n_words``, ``word_chars``: word count (split on ASCII whitespace) and their total length in
      code points.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by 5-grams that occur more than once.
    - ``base_failed``: too few words, or too many repeated words. Null and empty texts fail.
    - ``class_distance``, ``word_distance``: distance from the profile for the row's ``lang``, or
      from the nearest profile if ``lang`` is null or has no profile. If the text is too short or
      there are no profiles, the distance is null and its check passes.
    """
    profiles_col = unique_column_name(docs, "profiles")
    quality_fields = _build_quality_fields(profiles, col(profiles_col), rules)
    return with_fields(
        _with_profiles(docs, profiles, profiles_col), quality_fields
    ).drop(profiles_col)


def filter_by_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    kept_col = unique_column_name(docs, "kept")
    profiles_col = unique_column_name(docs, "profiles")
    kept_struct = struct(
        _build_quality_fields(profiles, col(profiles_col), rules)["kept"].alias(
            kept_col
        )
    )
    evaluated = with_fields(_with_profiles(docs, profiles, profiles_col), kept_struct)
    return evaluated.filter(kept_col).drop(kept_col, profiles_col)


def _with_profiles(
    docs: DataFrame, profiles: Sequence[LanguageProfile], output_col: str
) -> DataFrame:
    """Add the array ``output_col``: the profile for the row's ``lang``, or all if none matches."""
    spark = docs.sparkSession
    join_key = unique_column_name(docs, "key")
    fallback_col = unique_column_name(docs, "all")
    records = [_as_record(profile) for profile in profiles]
    lookup_rows = [
        (profile.lang, [record])
        for profile, record in zip(profiles, records, strict=True)
    ]
    lookup_df = create_local_df(
        spark, lookup_rows, f"`{join_key}` string, `{output_col}` {_PROFILES_SCHEMA}"
    )
    fallback_df = create_local_df(
        spark,
        [(True, records)],
        f"`{join_key}` boolean, `{fallback_col}` {_PROFILES_SCHEMA}",
    )
    lang = col("lang") if profiles else lit(None)
    joined = docs.join(broadcast(lookup_df), lang == col(join_key), "left").drop(
        join_key
    )
    joined = joined.join(
        broadcast(fallback_df), col(output_col).isNull() == col(join_key), "left"
    ).drop(join_key)
    return joined.withColumn(output_col, coalesce(output_col, fallback_col)).drop(
        fallback_col
    )


def _normalize(values: Sequence[float]) -> list[float]:
    total = sum(values)
    return [value / total if total else 1 / len(values) for value in values]


def _common_words(
    texts: DataFrame, languages: Sequence[str | None], top_n: int
) -> dict[str | None, dict[str, float]]:
    """Return each language's ``top_n`` most frequent words and their relative frequencies.

    Long words make up most of a vocabulary, so the first pass counts them by hash bucket. A
    bucket's count is an upper bound for each of its words, so exact counts are needed only for
    languages where a bucket ranks in the top ``top_n``.
    """
    top_words = _top_words_bucketed(
        texts, languages, top_n, pooled=F.length("word") > _SHORT_WORD_CHARS
    )
    if recount_languages := [
        lang for lang, word_shares in top_words.items() if None in word_shares
    ]:
        top_words |= _top_words_bucketed(
            texts, recount_languages, top_n, pooled=lit(False)
        )
    return top_words


def _top_words_bucketed(
    texts: DataFrame, languages: Sequence[str | None], top_n: int, pooled: Column
) -> dict[str | None, dict[str | None, float]]:
    """Like ``_common_words``, but hash-bucket words matching ``pooled``; buckets appear as None."""
    if languages != [None]:
        texts = texts.filter(col("lang").isin(languages))
    bucket = when(pooled, pmod(F.hash("word"), lit(_WORD_BUCKETS))).alias("pool")
    counts = (
        texts.select("lang", explode(_split_on_whitespace(lower("text"))).alias("word"))
        .filter(col("word") != "")
        .groupBy("lang", when(~pooled, col("word")).alias("word"), bucket)
        .count()
        .withColumn("part", pmod(xxhash64("word", "pool"), lit(1024)))
    )
    # Two-stage top-N: rank within hash partitions so only their top rows reach the language window.
    is_alpha_or_bucket = col("word").isNull() | col("word").rlike(r"^[\p{L}\p{M}]+$")
    order = (is_alpha_or_bucket.desc(), desc("count"), col("word"))
    partition_window = Window.partitionBy("lang", "part")
    language_window = Window.partitionBy("lang")
    candidates = counts.withColumns(
        {
            "place": row_number().over(partition_window.orderBy(*order)),
            "total": F.sum("count").over(partition_window),
        }
    ).filter(col("place") <= top_n)
    total = F.sum(when(col("place") == 1, col("total"))).over(language_window)
    ranked = candidates.select(
        "lang",
        "word",
        (col("count") / total).alias("share"),
        row_number().over(language_window.orderBy(*order)).alias("rank"),
    )
    top_words = {lang: {} for lang in languages}
    for row in sorted(
        ranked.filter(col("rank") <= top_n).collect(), key=lambda row: row.rank
    ):
        top_words[row.lang][row.word] = row.share
    return top_words


def _build_quality_fields(
    profiles: Sequence[LanguageProfile], candidate_profiles: Column, rules: QualityRules
) -> Column:
    text = text_or_empty()
    word_bins = 1 + max((len(profile.common_words) for profile in profiles), default=0)

    def compute_metrics(words: Column, class_counts: Column) -> Column:
        length = _sum(class_counts)
        whitespace_count = class_counts[1]
        other_count = class_counts[_NUM_CLASSES - 1]
        symbol_count = regexp_count(text, lit(f"[{_SYMBOLS}]"))
        counts = {
            "n_words": size(words),
            "word_chars": length - whitespace_count,
            "n_symbols": when(other_count > 0, symbol_count).otherwise(0),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        distances = {
            "class_distance": when(
                length >= max(rules.min_histogram_chars, 1),
                _class_distance(class_counts, candidate_profiles),
            ),
            "word_fit": when(
                size(words) >= max(rules.min_histogram_words, 1),
                _word_distances(words, candidate_profiles),
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            *(distance.alias(name) for name, distance in distances.items()),
        )

    def apply_rules(metrics: Column) -> Column:
        def is_within_threshold(
            distance: Column, threshold: Column | float, num_bins: int, allowance: float
        ) -> Column:
            expected_divergence = try_divide(
                lit((num_bins - 1) / (8 * math.log(2))), metrics.n_words
            )
            return coalesce(
                distance**2 <= threshold**2 + allowance * expected_divergence, lit(True)
            )

        class_distance = metrics.class_distance
        word_distance = metrics.word_fit.distance
        word_threshold = rules.max_word_distance_share * metrics.word_fit.without_common
        base_failed = (metrics.n_words < rules.min_words) | (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        passed = (
            ~base_failed
            & is_within_threshold(
                class_distance,
                rules.max_class_distance,
                _NUM_CLASSES,
                rules.class_noise_allowance,
            )
            & is_within_threshold(
                word_distance, word_threshold, word_bins, rules.word_noise_allowance
            )
        )
        output_metrics = metrics.withField("word_distance", word_distance).dropFields(
            "word_fit"
        )
        return output_metrics.withField("base_failed", base_failed).withField(
            "kept", passed
        )

    def compute_metrics_from_tokens(tokens: Column) -> Column:
        class_counts = _class_counts(text, blanks=size(tokens) - 1)
        return bind(
            array_remove(tokens, ""),
            lambda words: bind(class_counts, partial(compute_metrics, words)),
        )

    return bind(
        bind(_split_on_whitespace(text), compute_metrics_from_tokens), apply_rules
    )


def _split_on_whitespace(text: Column) -> Column:
    """Split text into words. Leading, trailing or consecutive whitespace yields empty strings."""
    return split(regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
    )
    return bind(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams: sort by a cheap hash, then verify hash matches as text."""

    def find_duplicates(
        values: Column, is_match: Callable[[Column, Column], Column]
    ) -> Column:
        def pair_if_match(current: Column, following: Column) -> Column:
            return when(
                is_match(current, following), array(current, following)
            ).otherwise(array())

        def match_adjacent(sorted_values: Column) -> Column:
            return zip_with(
                sorted_values,
                F.slice(sorted_values, 2, size(sorted_values)),
                pair_if_match,
            )

        return flatten(bind(sort_array(values), match_adjacent))

    def pack_hash_and_start(first_word: Column, start: Column) -> Column:
        hashed = xxhash64(
            concat(first_word, words[start + 2], words[start + (REPEAT_WINDOW - 1)])
        )
        return shiftleft(hashed, 32).bitwiseOR(start)

    def extract_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, increment: total + increment)

    packed_keys = transform(
        F.slice(words, 1, size(words) - REPEAT_WINDOW + 1), pack_hash_and_start
    )
    candidates = array_distinct(
        find_duplicates(packed_keys, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0)
    )
    repeated_ngrams = find_duplicates(
        transform(candidates, extract_ngram), lambda a, b: a.phrase == b.phrase
    )
    covered_count = bind(
        sort_array(array_distinct(repeated_ngrams.start)), count_covered_words
    )
    return when(size(words) > REPEAT_WINDOW, covered_count).otherwise(0)


def _class_counts(text: Column, blanks: Column) -> Column:
    """Count the characters in each class, given the whitespace count ``blanks``.

    Each regex removes its class, leaving less text for the next to scan. Whitespace and a-z are
    removed first, in one pass, because they form long runs and so produce few matches.
    """

    def count_by_class(remaining: Column, classes: Sequence[str]) -> Column:
        def count_and_recurse(stripped: Column) -> Column:
            return concat(
                array(F.length(remaining) - F.length(stripped)),
                count_by_class(stripped, classes[1:]),
            )

        if not classes:
            return array(F.length(remaining))
        return bind(
            regexp_replace(remaining, f"[{classes[0]}]+", ""), count_and_recurse
        )

    def build_histogram(remaining: Column) -> Column:
        ascii_lower_count = octet_length(text) - octet_length(remaining) - blanks
        return bind(
            count_by_class(remaining, (_PLAIN_LETTERS, *_MARKED_CLASSES)),
            lambda counts: concat(
                array(ascii_lower_count + counts[0], blanks),
                F.slice(counts, 2, _NUM_CLASSES),
            ),
        )

    return bind(
        regexp_replace(text, f"[{ascii_lowercase}{whitespace}]+", ""), build_histogram
    )


def _class_distance(counts: Column, profiles: Column) -> Column:
    return _min_profile_distance(
        profiles, lambda profile: _jensen_shannon(counts, profile.class_shares)
    )


def _word_distances(words: Column, profiles: Column) -> Column:
    """Return the word ``distance`` to the nearest profile, and the baseline ``without_common``.

    The baseline is the distance between that profile and a text with none of its common words.
    """

    def filter_common_words(profile: Column) -> Column:
        short_words = F.filter(words, lambda word: F.length(word) <= profile.longest)
        lowercased = transform(short_words, lambda word: lower(word))
        return F.filter(
            lowercased, lambda word: array_contains(profile.common_words, word)
        )

    def compute_distances(matches: Column, profile: Column) -> Column:
        common_counts = transform(
            profile.common_words,
            lambda word: size(matches) - size(array_remove(matches, word)),
        )
        histogram = bind(
            common_counts,
            lambda counts: array_append(counts, size(words) - _sum(counts)),
        )
        distance = bind(
            histogram, lambda bins: _jensen_shannon(bins, profile.word_shares)
        )
        baseline_histogram = array_append(
            array_repeat(lit(0), size(profile.common_words)), 1
        )
        baseline_distance = _jensen_shannon(baseline_histogram, profile.word_shares)
        return struct(
            distance.alias("distance"), baseline_distance.alias("without_common")
        )

    return _min_profile_distance(
        profiles,
        lambda profile: bind(
            filter_common_words(profile),
            lambda matches: compute_distances(matches, profile),
        ),
    )


def _min_profile_distance(
    profiles: Column, distance_fn: Callable[[Column], Column]
) -> Column:
    """Return the minimum distance across ``profiles``, or null if there are none."""
    return array_min(transform(profiles, distance_fn))


def _as_record(profile: LanguageProfile) -> dict:
    return {
        "class_shares": list(profile.class_shares),
        "common_words": list(profile.common_words),
        "word_shares": [*profile.word_shares, max(1.0 - sum(profile.word_shares), 0.0)],
        "longest": max(map(len, profile.common_words), default=0),
    }


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _jensen_shannon(counts: Column, shares: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between observed counts and reference shares."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    observed = bind(
        _sum(counts), lambda total: transform(counts, lambda count: count / total)
    )
    terms = zip_with(observed, shares, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return sqrt(greatest(_sum(terms), lit(0.0)))
