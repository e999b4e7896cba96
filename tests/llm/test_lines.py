import numpy as np
import pytest

from tabulant.llm import queries_sql
from tabulant.llm.kernels import bloom
from tabulant.llm.lines import drop_repeated_lines, find_candidate_lines
from tabulant.llm.queries import repeated_line_removal
from tabulant.operators import joins
from tests.llm.texts import assert_rows_preserved
from tests.support import assert_matches_sql, assert_rows


def test_query_matches_sql(spark, data_dir, duck):
    result = repeated_line_removal(spark, data_dir)
    assert_matches_sql(result, duck, queries_sql.REPEATED_LINE_REMOVAL)


def test_dedup_keys_ignore_only_ascii_case_and_surrounding_whitespace(documents):
    texts = [
        "Menu\n\nÉ\na b",
        " MENU\r\n\né\na  b",
        "one\nmenu\n \nmenu",
        "twice\ntwice",
    ]
    assert_rows(
        drop_repeated_lines(documents(texts), min_documents=2),
        [
            (0, "\nÉ\na b", 4, 1),
            (1, "\né\na  b", 4, 1),
            (2, "one\n ", 4, 2),
            (3, texts[3], 2, 0),
        ],
    )


def test_keeps_first_occurrence_with_saturated_filter_and_shuffle_joins(
    documents, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    docs = documents([f"own {i}\nfooter\nfooter" for i in range(12_000)]).repartition(4)
    result = drop_repeated_lines(docs, keep_first=True, max_filter_bytes=8)
    expected = [
        (0, "own 0\nfooter", 3, 1),
        *((i, f"own {i}", 3, 2) for i in range(1, 12_000)),
    ]
    assert_rows(result, expected)


def test_candidate_lines_have_few_false_positives(documents):
    docs = documents([f"own {i}\npair {i // 2}" for i in range(6_000)]).repartition(3)
    keys = [row.key for row in find_candidate_lines(docs, 2**20).collect()]
    assert sum(key.startswith(b"pair") for key in keys) == 6_000
    assert len(keys) < 6_200


def test_duplicate_bloom_filter_has_no_false_negatives():
    hashes = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    batches = [hashes[:30_000], np.concatenate([hashes[29_000:], hashes[-500:]])]
    duplicate_filter = bloom.ShardedFilter.of(
        {0: bloom.build_duplicate_filter(batches, 50_000, 2**20).tobytes()}, 1
    )
    assert duplicate_filter.may_hold(
        np.concatenate([hashes[29_000:30_000], hashes[-500:]])
    ).all()
    assert duplicate_filter.may_hold(hashes[:29_000]).mean() < 0.02
    assert duplicate_filter.words.nbytes <= 8192


def test_handles_edge_case_rows(awkward):
    result = drop_repeated_lines(awkward, min_documents=2)
    assert_rows_preserved(result)
    assert result.filter("n_dropped > 0").count() == 0
    assert_rows(
        result.filter("doc_id IN (0, 1)").select("text", "n_lines"),
        [(None, 1), ("", 1)],
    )


def test_handles_empty_input_and_rejects_invalid_min_documents(no_documents):
    assert drop_repeated_lines(no_documents).count() == 0
    with pytest.raises(ValueError, match="two documents"):
        drop_repeated_lines(no_documents, min_documents=1)
