"""Benchmark contamination detection using fuzzy passage matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulant.llm.documents import (
    KEY_TYPE,
    keyed_texts,
    limit_arrow_batches,
    exclude_documents,
)
from tabulant.llm.kernels.qgrams import PassageIndex
from tabulant.workspace import materialize

BLOCK_CHARS = 500_000


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark passages.

    Texts are normalized by lowercasing and collapsing each run of spaces and punctuation to one
    space. A passage is any window of ``passage_chars`` consecutive characters in an item. A
    shorter item is a single passage, and items under ``min_chars`` are ignored as too common to
    indicate contamination. A passage matches within an edit distance (insertions, deletions and
    substitutions) of ``edit_share`` times its length. That limit is lowered if the edits could
    leave fewer than four q-grams of length ``gram_chars`` intact.
    """

    passage_chars: int = 64
    min_chars: int = 24
    edit_share: float = 0.1
    gram_chars: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.gram_chars <= self.passage_chars or self.passage_chars < 4:
            raise ValueError(
                "A passage needs four characters or more, and room for a q-gram"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return (doc_id, item_id, start, end, edits) for each span that matches a benchmark item.

    ``benchmark`` has ``item_id`` and ``text`` columns. Overlapping passages of an item are merged
    into one span, and ``edits`` is the edit distance of its best passage. Offsets are zero-based
    code points with an exclusive end. Clean documents and null texts on either side produce no
    rows. Rows with the same id and text are reported once.

    Items are broadcast in blocks of about ``block_chars`` characters. The documents are scanned
    once per block, without a shuffle.
    """
    matches = _find_matches(docs, benchmark, config, block_chars)
    return matches.distinct().select(
        "document.doc_id", "item_id", "start", "end", "edits"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows for which ``find_contamination`` reports a match."""
    return exclude_documents(docs, _find_matches(docs, benchmark, config, block_chars))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, block_chars: int
) -> DataFrame:
    limit_arrow_batches(docs.sparkSession)
    texts = keyed_texts(docs)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"document {KEY_TYPE}, item_id {id_type}, start long, end long, edits long"
    )
    block_matches = [
        _search_block(texts, block, config, schema)
        for block in _split_benchmark(benchmark, block_chars)
    ]
    return reduce(DataFrame.union, block_matches)


def _split_benchmark(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """Split the benchmark into blocks of (item_id, text), always yielding at least one block.

    A block can exceed ``block_chars`` only if it contains a single item.
    """
    items = (
        benchmark.select("item_id", "text").where(col("text").isNotNull()).distinct()
    )
    block, size = [], 0
    for item_id, text in items.toLocalIterator(prefetchPartitions=True):
        if block and size + len(text) > block_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def _search_block(
    texts: DataFrame, block: list[tuple], config: MatchConfig, schema: StructType
) -> DataFrame:
    block_broadcast = texts.sparkSession.sparkContext.broadcast(block)
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(
            [text for _, text in block_broadcast.value], *astuple(config)
        )
        for batch in batches:
            decoded = [
                text.decode(errors="replace") for text in batch["text"].to_pylist()
            ]
            if batch_matches := list(index.search(decoded)):
                row_indices, item_indices, *match_cols = zip(
                    *batch_matches, strict=True
                )
                item_ids = [block_broadcast.value[i][0] for i in item_indices]
                documents = batch["document"].take(pa.array(row_indices)).to_pylist()
                yield pa.record_batch(
                    [documents, item_ids, *match_cols], schema=arrow_schema
                )

    matches = materialize(texts.mapInArrow(search_partition, schema))
    block_broadcast.unpersist()
    return matches
