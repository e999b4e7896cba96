import zlib

import pytest

from tabulant.llm.language import fit_dictionaries, identify_languages
from tabulant.llm.queries import language_predictions
from tests.llm.texts import SYLLABLES, assert_rows_preserved, generate_prose
from tests.support import collect_by_key

DICTIONARIES = {
    lang: generate_prose(0, 3000, lang).lower().encode() for lang in SYLLABLES
}


def test_predicts_language_of_held_out_documents(spark, data_dir, sample):
    rows = language_predictions(spark, data_dir).collect()
    assert len(rows) == len(sample)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [(row, sample[row.doc_id]) for row in rows if row.held_out]
    correct = [
        row.lang_pred == doc["lang"]
        for row, doc in held_out
        if doc["lang"] and doc["text"]
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_prediction_uses_full_text(documents):
    text = f"{generate_prose(1, 300, 'aa')} {generate_prose(2, 3000, 'cc')}"
    assert identify_languages(documents([text]), DICTIONARIES).first().language == "cc"


def test_texts_without_letters_are_undetermined(documents):
    rows = identify_languages(
        documents([None, "", "12 ½ ?! \U0001f600"]), DICTIONARIES
    ).collect()
    assert {(row.language, row.best_language, row.margin) for row in rows} == {
        ("und", "und", 0)
    }


def test_tie_is_undetermined_with_first_dictionary_as_best_language(documents):
    identical_dictionaries = {"second": DICTIONARIES["aa"], "first": DICTIONARIES["aa"]}
    row = identify_languages(
        documents([generate_prose(3, 50)]), identical_dictionaries
    ).first()
    assert (row.language, row.best_language, row.margin) == ("und", "second", 0)


def test_fit_bounds_model_size_and_ignores_duplicates(table):
    rows = [(generate_prose(i, 40), "aa") for i in range(300)] + [
        (generate_prose(0, 40, "bb"), "bb")
    ] * 500
    labelled_df = table("text string, lang string", rows)
    dictionaries = fit_dictionaries(labelled_df, rows_per_language=20, excerpt_chars=30)
    assert list(dictionaries) == ["bb", "aa"]
    assert 400 < len(dictionaries["aa"]) <= 20 * 31 + 1 and len(dictionaries["bb"]) < 40
    assert dictionaries == fit_dictionaries(labelled_df.repartition(5), 20, 30)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_dictionaries(labelled_df, max_languages=1)


def test_handles_edge_case_rows(awkward):
    result = identify_languages(awkward, fit_dictionaries(awkward))
    assert_rows_preserved(result)
    assert (
        collect_by_key(result.filter("doc_id IN (0, 3)"), "doc_id")[3].language == "aa"
    )


def test_handles_empty_input_or_dictionaries(no_documents, documents):
    assert fit_dictionaries(no_documents) == {}
    assert identify_languages(no_documents, DICTIONARIES).count() == 0
    assert identify_languages(documents(["word"]), {}).first().best_language == "und"


def test_learns_language_from_single_letter(table):
    docs = table("text string, lang string", [("a", "aa")])
    row = identify_languages(docs, fit_dictionaries(docs)).first()
    assert (row.language, row.margin) == ("aa", 1)
