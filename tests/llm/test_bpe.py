import hashlib
import random
import struct

import pytest
from tokenizers import Tokenizer

from tabulant.llm import bpe
from tabulant.llm.queries import BPE_FILE, token_round_trip, tokenizer_file
from tabulant.llm.vocabulary import ByteLevelVocabulary
from tests.llm.texts import EDGE_CASE_ROWS, assert_rows_preserved
from tests.support import assert_rows, collect_by_key, session_settings


@pytest.fixture(scope="module")
def vocabulary():
    return ByteLevelVocabulary(tokenizer_file(BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(BPE_FILE))


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_round_trip_matches_reference_tokenizer(spark, data_dir, sample, library):
    def expected_row(doc_id, text):
        ids = encode_ids(library, text)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (hashlib.sha256(data).hexdigest() for data in (packed, decoded))
        return doc_id, len(ids), *digests

    rows = [expected_row(doc_id, doc["text"]) for doc_id, doc in sample.items()]
    assert_rows(token_round_trip(spark, data_dir), rows)


def test_edge_case_texts_round_trip_with_small_blocks(
    spark, documents, vocabulary, library
):
    rng = random.Random(0)
    parts = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "᠎",
        "　",
        "\x00",
        "a",
    ]
    parts += [
        "'s",
        "'S",
        "'",
        "ll",
        "é",
        "é",
        "42",
        "½",
        "<|endoftext|>",
        "<|",
        "中",
        "🙂",
        "!",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        encoded = bpe.encode(documents(texts), vocabulary, block_words=500)
        ids = collect_by_key(encoded, "doc_id")
        decoded = collect_by_key(bpe.decode(encoded, vocabulary), "doc_id")
    assert [ids[i].token_ids for i in range(1500)] == [
        encode_ids(library, text) for text in texts
    ]
    assert [decoded[i].text for i in range(1500)] == texts


def test_pre_tokenization_matches_reference_across_unicode(
    documents, vocabulary, library
):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(map(chr, code_points[i : i + 2001]))
        for i in range(0, len(code_points), 2000)
    ]
    docs = documents(texts)
    for text, words in docs.select("text", vocabulary.words(docs.text)).collect():
        assert words == [
            text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)
        ]


def test_each_distinct_word_is_encoded_once(table, vocabulary, library):
    rows = [*((block, 0, " the") for block in range(50)), (0, 1, " tokenization")]
    words = bpe.build_word_table(
        table("block long, slot int, word string", rows), vocabulary
    )
    expected = [
        (w, encode_ids(library, w), n) for w, n in ((" the", 50), (" tokenization", 1))
    ]
    assert_rows(words.selectExpr("word", "ids", "size(places)"), expected)


def test_decode_matches_reference_for_arbitrary_ids(table, vocabulary, library):
    rng = random.Random(0)
    id_lists = [rng.choices(range(90, 260), k=rng.randrange(8)) for _ in range(500)]
    id_lists += [list(range(50_257)), [70_000, 64]]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, 64])]
    decoded = bpe.decode(table("doc_id long, token_ids array<int>", rows), vocabulary)
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert_rows(decoded, [*enumerate(expected), (-1, ""), (-2, "a")])


def test_encode_verified_handles_edge_case_rows(awkward, vocabulary, library):
    result = bpe.encode_verified(awkward, vocabulary)
    assert_rows_preserved(result)
    expected = [
        (row[0], len(encode_ids(library, row[1])), True) for row in EDGE_CASE_ROWS
    ]
    assert_rows(result.select("doc_id", "n_tokens", "round_trips"), expected)


def test_empty_input_text_only_schema_and_unsupported_tokenizer(
    no_documents, documents, vocabulary
):
    assert bpe.encode_verified(no_documents, vocabulary).count() == 0
    encoded = bpe.encode(documents(["one two"]).select("text"), vocabulary)
    assert_rows(bpe.decode(encoded, vocabulary), [("one two",)])
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelVocabulary(tokenizer_file("word_bpe_49k.json"))


def test_encode_handles_block_with_no_words(documents, vocabulary):
    assert_rows(bpe.encode(documents([None, ""]), vocabulary), [(0, []), (1, [])])
