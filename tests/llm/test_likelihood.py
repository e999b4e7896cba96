import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tabulant.llm import queries_sql
from tabulant.llm.kernels import lattice
from tabulant.llm.kernels.arrays import flatten_bytes
from tabulant.llm.likelihood import PieceModel, score_documents
from tabulant.llm.queries import PIECE_FILE, document_likelihoods, tokenizer_file
from tests.llm.texts import EDGE_CASE_ROWS, ascii_lower, ascii_words, generate_prose
from tests.support import assert_matches_sql, assert_rows, collect_by_key

WEIGHTS = {
    b" ": 3,
    b"a": 5,
    b"b": 4,
    b"ab": 2,
    b" a": 2,
    b"aba": 1,
    b"bb": 0.5,
    b"\xc3\xa9": 0.1,
}
PIECES = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *WEIGHTS]))
MODEL = PieceModel.from_weights(WEIGHTS)
WORDS = [b" a", b" ababa", b" abbbab", " aéxb".encode()]


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def probability(word):
    return sum(
        math.exp(MODEL.scores[piece_ids].sum()) for piece_ids in segmentations(word)
    )


@pytest.mark.parametrize("block", [2, 5, 1000])
def test_forward_algorithm_sums_over_all_segmentations(block):
    words = flatten_bytes(pa.array(WORDS))
    log_probs = lattice.log_probabilities(MODEL.trie, MODEL.scores, *words, block)
    assert log_probs == pytest.approx([math.log(probability(word)) for word in WORDS])


def test_expected_counts_match_brute_force():
    counts = np.array([1, 2, 3, 4])
    expected = np.zeros(len(PIECES))
    for word, count in zip(WORDS, counts):
        for piece_ids in segmentations(word):
            np.add.at(
                expected,
                piece_ids,
                count * math.exp(MODEL.scores[piece_ids].sum()) / probability(word),
            )
    actual = lattice.expected_counts(
        MODEL.trie, MODEL.scores, *flatten_bytes(pa.array(WORDS)), counts
    )
    assert actual == pytest.approx(expected)


def test_sentencepiece_model_probabilities_sum_to_one():
    model = PieceModel.from_sentencepiece(tokenizer_file(PIECE_FILE))
    assert np.exp(model.scores).sum() + math.exp(model.end_score) == pytest.approx(1)


@pytest.mark.parametrize("frequent_words", [0, 2, 100])
def test_document_score_is_marginal_log_probability_over_lattice(
    documents, frequent_words
):
    texts = ["AB\taba  a", "a a\nbb\x0bé\x1cx\x85\x0c", None, "ab a"]
    result = score_documents(
        documents(texts), MODEL, adaptations=0, frequent_words=frequent_words
    )
    normalized = (
        "".join(f" {word}" for word in ascii_words(ascii_lower(text))) for text in texts
    )
    scores = (
        math.log10(probability(s.encode()) * math.exp(MODEL.end_score))
        for s in normalized
    )
    assert_rows(result.select("doc_id", "score"), enumerate(scores))


def test_word_count_scores_match_sql(spark, data_dir, duck, sample):
    held_out = [zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in sample]
    duck.register("folds", pa.table({"doc_id": list(sample), "held_out": held_out}))
    result = document_likelihoods(spark, data_dir)
    assert_matches_sql(result.drop("score"), duck, queries_sql.WORD_COUNT_SCORES)
    assert result.filter("NOT (score BETWEEN -1e9 AND 0)").count() == 0


def test_adaptation_improves_held_out_score_without_leakage(documents):
    model = PieceModel.from_sentencepiece(tokenizer_file(PIECE_FILE))
    texts = [generate_prose(seed, 300) for seed in range(40)]
    held_out = col("doc_id") >= 39
    baseline, adapted, with_extra_held_out = (
        collect_by_key(
            score_documents(documents(texts + extra_texts), model, held_out, steps),
            "doc_id",
        )[39].score
        for extra_texts, steps in (
            ([], 0),
            ([], 1),
            ([generate_prose(0, 5000, "bb")], 1),
        )
    )
    assert baseline < adapted * 1.2 and adapted == pytest.approx(with_extra_held_out)


def test_handles_edge_case_rows(awkward):
    result = score_documents(awkward, MODEL)
    token_counts = [(row[0], len(ascii_words(row[1])) + 1) for row in EDGE_CASE_ROWS]
    assert_rows(result.select("doc_id", "n_known"), token_counts)
    rows = result.collect()
    assert all(math.isfinite(row.score) for row in rows)
    assert {row.train_tokens for row in rows} == {
        sum(count for _, count in token_counts)
    }


def test_handles_empty_input_or_training_set(no_documents, documents):
    assert score_documents(no_documents, MODEL).count() == 0
    score = math.log10(probability(b" a") * math.exp(MODEL.end_score))
    result = score_documents(documents(["a"]), MODEL, lit(True))
    assert_rows(result, [(0, True, 2, 0, 0, 0.0, score)])
