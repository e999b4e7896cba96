"""Byte-pair encoding using a table of distinct words, and join-based decoding.

Texts are split into words and grouped into dictionary-encoded blocks. Each block stores its
distinct words and the slot (dictionary index) of the word at every position. Words are then
deduplicated across blocks into a corpus-wide word table and tokenized once. The token ids are
joined back to the slots, and through them to the positions. A word is shuffled once per block
regardless of its frequency, and the positions are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType
from tokenizers import Tokenizer

from tabulant.functions.columns import column
from tabulant.llm.documents import (
    limit_arrow_batches,
    unique_column_name,
    text_or_empty,
)
from tabulant.llm.kernels.arrays import (
    as_lists,
    flatten_bytes,
    coalesce_batches,
    lengths_to_offsets,
    find_runs,
    release_memory_after,
)
from tabulant.llm.vocabulary import ByteLevelVocabulary
from tabulant.operators.joins import MAX_BROADCAST_BYTES
from tabulant.sources.tables import create_local_df
from tabulant.workspace import materialize, materialize_in_buckets, shuffle_partitions

BLOCK_WORDS = 8_000_000

_BLOCKS_PER_TASK = 2**20
_WORDS_PER_ROW = 50_000
_REPLY_BYTES_PER_BATCH = 8 * 1024**2
# Serializing a row to Python costs far more than a lookup, so each row holds several ids.
_IDS_PER_ROW = 16
_IDS_PER_CHUNK = 8192
_TEXTS_PER_BATCH = 64
_OUTPUT_SCHEMA = "token_ids array<int>, packed_ids binary"
_BLOCK_PARTS_SCHEMA = (
    "block long, first_slot int, words array<string>, slots binary, lengths array<int>"
)


def encode(
    docs: DataFrame,
    vocabulary: ByteLevelVocabulary,
    packed: bool = False,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``token_ids``.

    The ids match the ``tokenizers`` library with special-token insertion, truncation and padding
    disabled; an added token that appears literally in a text still maps to its id. Null or empty
    text produces no ids. ``packed`` adds ``packed_ids``, the same ids as little-endian 32-bit
    integers, which is the format trainers read. ``block_words`` limits how many words a task
    buffers at once and never affects the result.
    """
    limit_arrow_batches(docs.sparkSession)
    output_cols = ["token_ids", "packed_ids"] if packed else ["token_ids"]
    passthrough = _passthrough_struct(docs, "text", *output_cols)
    pretokenized = docs.select(
        passthrough, vocabulary.words(text_or_empty()).alias("words")
    )
    block_schema = StructType.fromDDL(_BLOCK_PARTS_SCHEMA).add(
        "rows", ArrayType(pretokenized.schema["row"].dataType)
    )
    blocks = pretokenized.mapInArrow(
        lambda batches: release_memory_after(_build_blocks(batches, block_words)),
        block_schema,
    )
    blocks = materialize_in_buckets(blocks, "block")

    word_slots = blocks.select(
        "block", "first_slot", posexplode("words").alias("offset", "word")
    )
    word_slots = word_slots.select(
        "block", (col("first_slot") + col("offset")).alias("slot"), "word"
    )
    word_table = build_word_table(word_slots, vocabulary).drop("word")
    replies = word_table.mapInArrow(
        lambda batches: release_memory_after(_build_replies(batches)),
        "block long, ids binary",
    )
    positions = blocks.filter(col("slots").isNotNull()).select(
        "block", "slots", "lengths", "rows"
    )
    output_schema = StructType(
        [StructType.fromDDL(_OUTPUT_SCHEMA)[name] for name in output_cols]
    )
    output_schema.add("row", blocks.schema["rows"].dataType.elementType)
    by_block = positions.groupBy("block").cogroup(replies.groupBy("block"))
    encoded = by_block.applyInArrow(
        lambda left, right: _assemble_token_ids(left, right).select(
            [*output_cols, "row"]
        ),
        output_schema,
    )
    return _unpack_passthrough(encoded, *output_cols)


def encode_verified(docs: DataFrame, vocabulary: ByteLevelVocabulary) -> DataFrame:
    """Run ``encode`` and add ``n_tokens`` and ``round_trips`` (whether ids decode to the text)."""
    digest = xxhash64(text_or_empty())
    passthrough = _passthrough_struct(
        docs, "text", "token_ids", "n_tokens", "round_trips"
    )
    encoded = encode(
        docs.select(passthrough, digest.alias("digest"), "text"), vocabulary
    )
    return _unpack_passthrough(
        decode(encoded.withColumn("ids", col("token_ids")), vocabulary),
        col("ids").alias("token_ids"),
        size("ids").cast("long").alias("n_tokens"),
        (digest == col("digest")).alias("round_trips"),
    )


def build_word_table(
    word_slots: DataFrame, vocabulary: ByteLevelVocabulary
) -> DataFrame:
    """Return each distinct ``word`` with its token ``ids`` and its ``places`` (block, slot).

    To bound the size of ``places``, a word gets a separate row for each range of 65,536 tasks.
    """
    definition_broadcast = word_slots.sparkSession.sparkContext.broadcast(
        vocabulary.definition
    )

    @arrow_udf("array<int>")
    def tokenize_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(definition_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            encodings = (
                tokenizer.encode(word, add_special_tokens=False)
                for word in batch.to_pylist()
            )
            yield pa.array(
                (encoding.ids for encoding in encodings), pa.list_(pa.int32())
            )

    group_keys = ("word", expr(f"block div {_BLOCKS_PER_TASK * 2**16}"))
    return (
        word_slots.repartition(shuffle_partitions(word_slots.sparkSession), *group_keys)
        .groupBy(*group_keys)
        .agg(collect_list(struct("block", "slot")).alias("places"))
        .select("word", tokenize_words("word").alias("ids"), "places")
    )


def decode(encoded: DataFrame, vocabulary: ByteLevelVocabulary) -> DataFrame:
    """Decode each row, replacing ``token_ids`` with ``text``.

    Each id is joined to its vocabulary piece, and a row's pieces are decoded as UTF-8 with invalid
    sequences replaced by U+FFFD. Null and unknown ids are skipped, and a null or empty array
    decodes to an empty string.
    """
    pieces = list(vocabulary.pieces())
    if sum(len(piece) + 4 for _, piece in pieces) > MAX_BROADCAST_BYTES:
        raise ValueError("The vocabulary is too large to be sent to every executor")
    pieces = materialize(
        create_local_df(encoded.sparkSession, pieces, "id int, piece binary")
    )
    id_chunks = transform(
        _starts("token_ids", _IDS_PER_CHUNK),
        lambda start: F.slice("token_ids", start + 1, _IDS_PER_CHUNK),
    )
    # arrays_zip pads with nulls, so only a row's first chunk has the passthrough columns. Broadcast
    # joins preserve the order of the ids, so their pieces can be reassembled without a shuffle.
    passthrough = array(_passthrough_struct(encoded, "text", "token_ids"))
    joined = encoded.select(
        inline(arrays_zip(passthrough, id_chunks)).alias("row", "ids")
    )
    joined = joined.withColumn("start", explode(_starts("ids", _IDS_PER_ROW)))
    for i in range(_IDS_PER_ROW):
        piece_lookup = broadcast(pieces.toDF(f"id_{i}", f"piece_{i}"))
        joined = joined.join(
            piece_lookup, expr(f"get(ids, start + {i}) = id_{i}"), "left"
        )
    piece_cols = (coalesce(f"piece_{i}", lit(b"")) for i in range(_IDS_PER_ROW))
    joined = joined.select(
        expr("if(start = 0, row, NULL) row"), concat(*piece_cols).alias("piece")
    )
    output_schema = (
        StructType().add("row", joined.schema["row"].dataType).add("text", "string")
    )
    return _unpack_passthrough(
        joined.mapInArrow(_assemble_texts, output_schema), "text"
    )


def _starts(array_col: str, step: int) -> Column:
    """Return every ``step``-th index of an array, including 0 even if it is null or empty."""
    return expr(f"sequence(0, greatest(array_size({array_col}) - 1, 0), {step})")


def _passthrough_struct(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a struct named ``row``.

    The first field is a placeholder, because a struct with no fields cannot be written to storage.
    """
    placeholder = lit(True).alias(unique_column_name(df, "present"))
    return struct(placeholder, *map(column, df.drop(*excluded_cols).columns)).alias(
        "row"
    )


def _unpack_passthrough(df: DataFrame, *output_cols: Column | str) -> DataFrame:
    _, *names = df.schema["row"].dataType.names
    return df.select(*(col("row")[name].alias(name) for name in names), *output_cols)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's dictionary rows in slot order, then one row of slots per input batch."""

    def dictionary_encode_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = pc.list_flatten(batch["words"]).dictionary_encode()
        lengths = pc.list_value_length(batch["words"]).to_numpy()
        return pa.record_batch({"row": batch["row"], "words": as_lists(words, lengths)})

    first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for block_id, table in enumerate(
        coalesce_batches(map(dictionary_encode_words, batches), 4 * block_words),
        first_block_id,
    ):
        encoded_words = pa.chunked_array(
            [chunk.values for chunk in table["words"].chunks]
        )
        encoded_words = encoded_words.unify_dictionaries()
        words = encoded_words.chunk(0).dictionary
        word_counts = sum(
            np.bincount(chunk.indices, minlength=len(words))
            for chunk in encoded_words.chunks
        )
        # Assign the lowest slots to the most frequent words, since small values compress best.
        ranking = pa.table({"rarity": -word_counts, "word": words})
        order = pc.sort_indices(
            ranking, [("rarity", "ascending"), ("word", "ascending")]
        )
        words, index_to_slot = words.take(order), np.argsort(order).astype(np.uint32)

        types = {
            "first_slot": pa.int32(),
            "words": pa.list_(words.type),
            "slots": pa.binary(),
        }
        types |= {"lengths": pa.list_(pa.int32()), "rows": pa.list_(table["row"].type)}
        defaults = {"block": [block_id]} | {
            name: pa.nulls(1, dtype) for name, dtype in types.items()
        }
        for first_slot in range(0, len(words), _WORDS_PER_ROW):
            word_slice = _as_single_list(
                words[first_slot : first_slot + _WORDS_PER_ROW]
            )
            yield pa.record_batch(
                defaults | {"first_slot": np.int32([first_slot]), "words": word_slice}
            )
        for chunk, batch in zip(encoded_words.chunks, table.to_batches(), strict=True):
            position_cols = {
                "slots": [_compress_ints(index_to_slot[chunk.indices])],
                "lengths": _as_single_list(pc.list_value_length(batch["words"])),
                "rows": _as_single_list(batch["row"]),
            }
            yield pa.record_batch(defaults | position_cols)


def _as_single_list(values: pa.Array) -> pa.Array:
    return as_lists(values, [len(values)])


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, split into byte planes because the high bytes are mostly zero."""
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7)
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(compression_params=params).compress(
        planes.tobytes()
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
    return planes.T.ravel().view("<u4")


def _build_replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each chunk of the word table into one message per block, mapping slots to token ids."""
    for table in coalesce_batches(batches, _REPLY_BYTES_PER_BATCH):
        locations, ids = table["places"].combine_chunks(), table["ids"].combine_chunks()
        blocks, slots = (
            field.to_numpy() for field in pc.list_flatten(locations).flatten()
        )
        order, word_indices = (
            np.lexsort((slots, blocks)),
            pc.list_parent_indices(locations).to_numpy(),
        )
        starts, _ = find_runs(blocks[order])
        messages = [
            _pack(slots[group], ids.take(word_indices[group]))
            for group in np.split(order, starts[1:])
        ]
        yield pa.record_batch({"block": blocks[order[starts]], "ids": messages})


def _pack(slots: np.ndarray, ids: pa.ListArray) -> bytes:
    parts = [len(slots)], np.diff(slots, prepend=0), np.diff(ids.offsets), ids.values
    return _compress_ints(np.concatenate(parts))


def _unpack(message: bytes) -> tuple[np.ndarray, pa.ListArray]:
    values = _decompress_ints(message).astype(np.int32)
    slot_deltas, lengths, ids = np.split(values[1:], [values[0], 2 * values[0]])
    return slot_deltas.cumsum(), as_lists(ids, lengths)


def _assemble_token_ids(positions: pa.Table, replies: pa.Table) -> pa.Table:
    """Build one block's output rows by looking up the token ids of the word at each position."""
    empty_replies = [_compress_ints(np.zeros(1))]
    slots, ids = zip(
        *map(_unpack, replies["ids"].to_pylist() or empty_replies), strict=True
    )
    ids = pa.concat_arrays(ids).take(np.argsort(np.concatenate(slots)))
    output_batches = []
    for compressed_slots, lengths, rows in zip(
        positions["slots"], positions["lengths"], positions["rows"]
    ):
        ids_per_word = ids.take(_decompress_ints(compressed_slots.as_py()))
        offsets = ids_per_word.offsets.take(
            lengths_to_offsets(lengths.values.to_numpy())
        )
        buffers = [
            None,
            pa.py_buffer(4 * offsets.to_numpy()),
            ids_per_word.values.buffers()[1],
        ]
        columns = {
            "row": rows.values,
            "token_ids": pa.ListArray.from_arrays(offsets, ids_per_word.values),
            "packed_ids": pa.Array.from_buffers(pa.binary(), len(rows), buffers),
        }
        output_batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(output_batches)


def _assemble_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate pieces into texts, starting a new text at each non-null ``row``."""
    pending_rows, text_buffers = [], []

    def flush(count: int) -> pa.RecordBatch:
        texts = pa.array(
            buffer.decode(errors="replace") for buffer in text_buffers[:count]
        )
        rows = pa.concat_arrays(pending_rows)
        pending_rows[:], text_buffers[:] = [rows[count:]], text_buffers[count:]
        return pa.record_batch({"row": rows[:count], "text": texts})

    for batch in batches:
        data, offsets = flatten_bytes(batch["piece"].fill_null(b""))
        (text_starts,) = (
            batch["row"].is_valid().to_numpy(zero_copy_only=False).nonzero()
        )
        continuation, *new_texts = np.split(data, offsets[text_starts])
        if text_buffers:
            text_buffers[-1] += continuation.data
        if new_texts:
            pending_rows.append(batch["row"].take(text_starts))
            text_buffers += map(bytearray, new_texts)
        if len(text_buffers) > _TEXTS_PER_BATCH:
            yield flush(len(text_buffers) - 1)
    if text_buffers:
        yield flush(len(text_buffers))
