import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabulant.llm.contamination import drop_contaminated, find_contamination
from tabulant.llm.kernels import qgrams
from tabulant.llm.queries import benchmark_contamination
from tests.llm.texts import EDGE_CASE_ROWS, LONG_TEXT, generate_prose
from tests.support import assert_rows


@pytest.fixture
def benchmark(table):
    return lambda texts: table("item_id int, text string", list(enumerate(texts)))


def normal(text):
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def min_substring_edit_distance(passage, text):
    """Return the minimum unbanded edit distance from the passage to any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, start=1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != passage_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "é", "é" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("at_once", [50, 65_536])
def test_qgram_filter_finds_all_matches_within_edit_budget(monkeypatch, at_once):
    monkeypatch.setattr(qgrams, "_POSITIONS_AT_ONCE", at_once)
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", at_once // 5)
    rng = random.Random(0)

    def random_letters(count):
        return "".join(rng.choices("abcd", k=count))

    items = [random_letters(length) for length in (20, 33, 40, 40)]
    copies = (
        apply_random_edits(rng, rng.choice(items), rng.randrange(9)) for _ in range(250)
    )
    texts = [
        random_letters(rng.randrange(25)) + copy + random_letters(rng.randrange(9))
        for copy in copies
    ]
    budgets = qgrams.edit_budgets(np.array([len(item) for item in items]), 0.15, 4)
    expected = {
        (row, item, edits)
        for row, text in enumerate(texts)
        for item, passage in enumerate(items)
        if (edits := min_substring_edit_distance(passage, text)) <= budgets[item]
    }
    matches = qgrams.PassageIndex(items, 40, 10, 0.15, 4).search(texts)
    assert {(row, item, edits) for row, item, _, _, edits in matches} == expected
    assert 100 < len(expected) < 240


def test_finds_partial_quote_at_any_offset():
    rng = random.Random(0)
    item = "".join(rng.choices("abcdefghijklmnop", k=150))
    texts = [item[start : start + 58] for start in range(93)]
    texts += [
        apply_random_edits(rng, item[start : start + 64], 6) for start in range(87)
    ]
    too_short = [item[start : start + 57] for start in range(94)]
    matches = qgrams.PassageIndex([item], 64, 24, 0.1, 8).search(texts + too_short)
    assert {row for row, *_ in matches} == set(range(len(texts)))


def test_long_items_match_brute_force_over_all_passages():
    rng = random.Random(1)
    item = "".join(rng.choices("abcd", k=50))
    quotes = (item[rng.randrange(30) :][: rng.randrange(20, 30)] for _ in range(120))
    texts = [apply_random_edits(rng, quote, rng.randrange(4)) for quote in quotes]
    min_edits = [
        min(min_substring_edit_distance(item[i : i + 24], text) for i in range(27))
        for text in texts
    ]
    expected = {(row, edits) for row, edits in enumerate(min_edits) if edits <= 3}
    matches = qgrams.PassageIndex([item], 24, 10, 0.125, 4).search(texts)
    assert {(row, edits) for row, *_, edits in matches} == expected
    assert 30 < len(expected) < 110


def test_query_finds_all_quoted_items_and_flags_no_clean_documents(
    spark, data_dir, sample
):
    items = pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    items = {item["item_id"]: normal(item["text"]) for item in items}
    texts = {doc_id: normal(doc["text"]) for doc_id, doc in sample.items()}
    quoted = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    found = {
        (row.doc_id, row.item_id)
        for row in benchmark_contamination(spark, data_dir).collect()
    }
    assert quoted and quoted <= found
    assert {doc_id for doc_id, _ in found} == {doc_id for doc_id, _ in quoted}


@pytest.mark.parametrize("block_chars", [100, 500_000])
def test_finds_reformatted_edited_and_partial_quotes(documents, benchmark, block_chars):
    items = [
        generate_prose(0, 50)[:-1],
        generate_prose(1, 50, "cc"),
        "Yes, it is.",
        None,
    ]
    reformatted = items[0].upper().replace(" ", " -\n")
    texts = [
        f"É {reformatted} x {items[0]}",
        apply_random_edits(random.Random(0), items[1], 12),
        items[1][90:170],
    ]
    texts += [items[0][:50], "Yes, it is.", generate_prose(2, 500)]
    result = find_contamination(
        documents(texts), benchmark(items), block_chars=block_chars
    )
    assert_rows(result.select("doc_id", "item_id").distinct(), [(0, 0), (1, 1), (2, 1)])
    spans = result.filter("doc_id = 0").orderBy("start").collect()
    assert [texts[0][row.start : row.end] for row in spans] == [reformatted, items[0]]


def test_handles_edge_case_rows(awkward, benchmark):
    items = benchmark(
        [
            LONG_TEXT[-200:],
            generate_prose(5, 20),
            generate_prose(7, 20, "bb"),
            generate_prose(8, 20),
            "x" * 500,
        ]
    )
    matches_df = find_contamination(awkward, items).select("doc_id", "item_id")
    assert_rows(matches_df, [(3, 0), (5, 1), (6, 2), (None, 3), (4, 4)])
    clean_df = drop_contaminated(awkward, items)
    assert clean_df.columns == awkward.columns
    expected = [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 7, 10, 11, 12)]
    assert_rows(clean_df.select("doc_id", "text", "lang"), expected)


def test_handles_empty_documents_or_benchmark(awkward, no_documents, benchmark):
    assert (
        find_contamination(no_documents, benchmark([generate_prose(0, 30)])).count()
        == 0
    )
    assert drop_contaminated(awkward, benchmark([])).count() == len(EDGE_CASE_ROWS)
