import math
import random
from collections import Counter

import pytest

from tabulant.llm import queries_sql
from tabulant.llm.quality import (
    LanguageProfile,
    fit_profiles,
    evaluate_quality,
    filter_by_quality,
)
from tabulant.llm.queries import quality_metrics
from tests.llm.texts import ascii_words, assert_rows_preserved, generate_prose
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    count_shuffles,
    physical_plan,
)

SCHEMA = "doc_id long, text string, lang string"


def jensen_shannon(counts, shares):
    pairs = [
        (count / sum(counts), share)
        for count, share in zip(counts, shares, strict=True)
    ]
    terms = (x * math.log2(2 * x / (p + q)) for p, q in pairs for x in (p, q) if x)
    return math.sqrt(sum(terms) / 2)


def test_counts_match_sql_without_python_udfs_or_shuffles(spark, data_dir, duck):
    metrics_df = quality_metrics(spark, data_dir)
    assert "Python" not in physical_plan(metrics_df) and count_shuffles(metrics_df) == 0
    counts_df = metrics_df.drop("kept", "class_distance", "word_distance")
    assert_matches_sql(counts_df, duck, queries_sql.QUALITY_COUNTS)


def test_quality_predictions_agree_with_labels(spark, data_dir, duck):
    predictions = {
        row.doc_id: row.kept for row in quality_metrics(spark, data_dir).collect()
    }
    labels = duck.sql(
        "SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL"
    ).fetchall()
    for quality in (0, 1):
        correct = [
            predictions[doc_id] == label for doc_id, label in labels if label == quality
        ]
        assert sum(correct) >= 0.93 * len(correct)


def test_repeated_word_counts_match_brute_force(table):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(200)]
    docs = table(SCHEMA, [(i, text, None) for i, text in enumerate(texts)])
    for row in evaluate_quality(docs, []).collect():
        words = row.text.split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {
            i + j
            for i, w in enumerate(windows)
            if windows.count(w) > 1
            for j in range(5)
        }
        assert row.n_repeat_words == len(covered)


def test_distances_match_jensen_shannon_definition(table):
    profile = LanguageProfile(
        "aa", [0.7, 0.15, 0.05, 0.04, 0.05, 0.01], ["ka", "ti"], [0.2, 0.1]
    )
    text = "Ka ka ti, 42 é# " * 20
    row = evaluate_quality(table(SCHEMA, [(0, text, "aa")]), [profile]).first()
    expected_class_distance = jensen_shannon([6, 5, 1, 2, 1, 1], profile.class_shares)
    assert row.class_distance == pytest.approx(expected_class_distance)
    assert row.word_distance == pytest.approx(
        jensen_shannon([2, 0, 3], [0.2, 0.1, 0.7])
    )


def test_rejects_outlier_histograms_unless_text_is_too_short(table):
    clean_rows = [
        (i, generate_prose(i, 400, lang), lang)
        for i, lang in enumerate(["aa", "cc"] * 20)
    ]
    words = ascii_words(generate_prose(99, 900))
    # Deliberately corrupted texts.
    outliers = {
        100: (" ".join(words).upper(), "aa"),
        101: ("$$$ ".join(words), "aa"),
        102: (" ".join(word for word in words if len(word) > 4), "aa"),
        103: (generate_prose(98, 900, "cc"), "aa"),
        104: (generate_prose(98, 900, "cc"), None),
        105: (" ".join(word for word in words[:60] if len(word) > 4), "aa"),
    }
    docs = table(
        SCHEMA, clean_rows + [(doc_id, *entry) for doc_id, entry in outliers.items()]
    )
    rows = collect_by_key(evaluate_quality(docs, fit_profiles(docs)), "doc_id")
    assert {doc_id for doc_id, row in rows.items() if not row.kept} == {
        100,
        101,
        102,
        103,
    }
    assert rows[105].word_distance is None


@pytest.mark.parametrize(
    ("common_share", "length"), [(0.2, 100), (0.2, 2000), (0.1, 200)]
)
def test_rejects_keyword_list(table, common_share, length):
    # A synthetic language and two texts, one of which has none of the language's common words.
    common_words = [f"{letter}o" for letter in "abcdefghijklmnopqrst"]
    keywords = [word for word in ascii_words(generate_prose(0, 9000)) if len(word) > 4][
        :length
    ]
    common_tokens = common_words * round(common_share * length / 20)
    mixed_tokens = random.Random(0).sample(
        common_tokens + keywords[len(common_tokens) :], length
    )
    docs = table(
        SCHEMA, [(0, " ".join(mixed_tokens), "aa"), (1, " ".join(keywords), "aa")]
    )
    class_shares = [0.85, 0.13, 0.01, 0.0, 0.01, 0.0]
    profile = LanguageProfile(
        "aa", class_shares, common_words, [common_share / 20] * 20
    )
    rows = collect_by_key(evaluate_quality(docs, [profile]), "doc_id")
    assert rows[0].kept and not rows[1].kept and not rows[1].base_failed


def test_profiles_count_all_words(table):
    texts = [generate_prose(i, 200) for i in range(30)]
    (profile,) = fit_profiles(
        table(SCHEMA, [(0, text, "aa") for text in texts]), common_words=5
    )
    counts = Counter(word for text in texts for word in ascii_words(text.lower()))
    top_words = sorted(counts, key=lambda word: (-counts[word], word))[:5]
    assert profile.common_words == top_words
    assert profile.word_shares == pytest.approx(
        [counts[w] / counts.total() for w in top_words]
    )


def test_handles_edge_case_rows(awkward):
    profiles = fit_profiles(awkward)
    metrics_df = evaluate_quality(awkward, profiles)
    assert_rows_preserved(metrics_df)
    blank_df = metrics_df.filter("doc_id IN (0, 1, 2)").select(
        "n_words", "base_failed", "kept"
    )
    assert set(blank_df.collect()) == {(0, True, False)}
    renamed_df = awkward.withColumnRenamed("copy", "kept")
    filtered_df = filter_by_quality(renamed_df, profiles)
    assert filtered_df.columns == renamed_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        3: 1,
        5: 2,
        6: 2,
        None: 2,
    }


def test_handles_empty_input(no_documents):
    assert evaluate_quality(no_documents, fit_profiles(no_documents)).count() == 0


def test_unlabelled_corpus_gets_single_profile(table):
    docs = table(SCHEMA, [(i, generate_prose(i, 100), None) for i in range(5)])
    (profile,) = fit_profiles(docs)
    assert profile.lang is None
    assert (
        evaluate_quality(docs, [profile]).filter("kept AND word_distance > 0").count()
        == 5
    )


def test_uses_per_language_profiles_with_many_languages(table):
    rows = [(i, generate_prose(i, 100), f"aa-{i}") for i in range(300)] + [
        (300, generate_prose(0, 100, "cc"), "zz")
    ]
    docs = table(SCHEMA, rows)
    profiles = fit_profiles(docs)
    assert len(profiles) == 301
    assert (
        evaluate_quality(docs, profiles).filter("kept AND word_distance < 1e-6").count()
        == 301
    )


def test_long_word_can_be_most_common(table):
    rows = [
        (0, generate_prose(0, 50) + " unusually" * 50, "aa"),
        (1, "a b a " * 9, "bb"),
    ]
    profiles = fit_profiles(table(SCHEMA, rows), common_words=1)
    top_words = [(profile.common_words, profile.word_shares) for profile in profiles]
    assert top_words == [(["unusually"], [0.5]), (["a"], [2 / 3])]
