"""Byte-level BPE encoding using a lookup table of distinct words, and decoding using a vocabulary join.

Spark splits the texts into words, and each distinct word in the corpus is encoded once. Joining every
occurrence to its token ids would shuffle many times the corpus size, with skew on hot keys such as 'the'.
Instead, texts are partitioned into blocks, the lookup table records which blocks use each word, and each block
receives only the entries it needs. Token ids are then joined back to the words by position within each block.
"""

import json
import os
from collections.abc import Iterator
from itertools import groupby, pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    flatten,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    spark_partition_id,
)
from tokenizers import Tokenizer

from shotwise.llm.batches import (
    bounded_slices,
    to_list_array,
    configure_arrow_batch_size,
    run_starts,
    text_chunks,
)
from shotwise.llm.corpus import materialize, total_text_bytes

# A word is optional whitespace followed by either letters up to a punctuation mark or digit, or everything up to
# the next whitespace. The tokenizer's own regex also splits at these boundaries, regardless of its Unicode version,
# so concatenating the token ids of the words gives the token ids of the full text.
_WORD = r"(?U)\s*+(?:\p{L}++(?=[\x00-\x7F\p{P}])|\S++)|\s++"
# Delimits words while a text is shuffled to its block. This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
_PACKED_BATCH_BYTES = 3 << 20
_TOKENS_PER_CHUNK = 1 << 19
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORD_TABLE_SCHEMA = pa.schema({"word": pa.string(), "ids": _TOKEN_IDS_TYPE})


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON definition and validate that it encodes each word independently."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tok = config["pre_tokenizer"] or {}
    splits_words = (
        pre_tok.get("type") == "ByteLevel"
        and pre_tok.get("use_regex")
        and not pre_tok["add_prefix_space"]
    )
    added_tokens_supported = all(
        token["content"].split() == [token["content"]]
        and not (
            token["content"][0].isalpha() or token["rstrip"] or token["single_word"]
        )
        for token in config["added_tokens"]
    )
    if (
        not (splits_words and added_tokens_supported)
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _load_tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    encodings = tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


def _word_table(split: DataFrame, n_blocks: int, definition: Broadcast) -> DataFrame:
    """Map each distinct ``word`` to its token ``ids`` and the ``blocks`` that use it (at most one per input task)."""

    @arrow_udf("array<int>")
    def encode_words_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _load_tokenizer(definition.value)
        for words in batches:
            yield _encode_words(tokenizer, words)

    # Collect block ids into 64-bit bitmasks first, so the pass over all occurrences stays a plain hash aggregate.
    occurrences_df = split.select("block", explode_outer("words").alias("word"))
    bitmasks_df = occurrences_df.groupBy(
        expr("nvl(word, '') AS word"), expr("block - block % 64 AS first")
    ).agg(expr("bit_or(shiftleft(1L, block % 64)) AS bits"))
    block_ids = expr(
        f"filter(sequence(first, least(first + 63, {n_blocks - 1})), b -> getbit(bits, b - first) = 1)"
    )
    distinct_words_df = bitmasks_df.groupBy("word").agg(
        flatten(collect_list(block_ids)).alias("blocks")
    )
    return materialize(distinct_words_df.withColumn("ids", encode_words_udf("word")))


def _pack_batches(split: DataFrame) -> DataFrame:
    """Serialize pre-tokenized texts as compressed Arrow IPC batches, half the size of Spark's own shuffle format."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.binary_join(
                batch["words"].cast(pa.list_(pa.binary())), _WORD_SEPARATOR
            )
            for chunk in text_chunks(
                [pa.record_batch({"doc_id": batch["doc_id"], "text": texts})],
                _PACKED_BATCH_BYTES,
            ):
                sink = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(
                    compression=pa.Codec("zstd", 3), use_threads=False
                )
                with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
                    writer.write_batch(chunk)
                yield pa.record_batch(
                    {
                        "block": batch["block"][:1],
                        "parcel": [sink.getvalue().to_pybytes()],
                    }
                )

    return split.mapInArrow(serialize_batches, "block int, parcel binary")


def _join_by_position(
    parcel: pa.Buffer, table: pa.RecordBatch, definition: Broadcast
) -> pa.RecordBatch:
    """Look up a serialized batch's words in the block's lookup table and concatenate their token ids per document."""
    batch = pa.ipc.open_stream(
        parcel, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    word_lists = pc.split_pattern(batch["text"], _WORD_SEPARATOR)
    words = word_lists.flatten().view(pa.string()).dictionary_encode()
    lookup = table.filter(pc.is_in(table["word"], words.dictionary)).cast(
        _WORD_TABLE_SCHEMA
    )
    # Non-deterministic input partitioning can send a text to a block whose lookup table is missing its words.
    if len(lookup) < len(words.dictionary):
        missing = words.dictionary.filter(
            pc.invert(pc.is_in(words.dictionary, lookup["word"]))
        )
        fallback = pa.record_batch(
            [missing, _encode_words(_load_tokenizer(definition.value), missing)],
            _WORD_TABLE_SCHEMA,
        )
        lookup = pa.concat_batches([lookup, fallback])
    ids_per_word = (
        lookup["ids"]
        .take(pc.index_in(words.dictionary, lookup["word"]))
        .take(words.indices)
    )
    doc_offsets = ids_per_word.offsets.take(word_lists.offsets)
    ids = ids_per_word.flatten()
    buffers = [
        None,
        pa.py_buffer(4 * doc_offsets.to_numpy()),
        pa.py_buffer(ids.to_numpy().astype("<u4")),
    ]
    packed = pa.Array.from_buffers(pa.binary(), len(batch), buffers)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "ids": pa.ListArray.from_arrays(doc_offsets, ids),
            "packed": packed,
        }
    )


def _split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches at block boundaries."""
    for batch in batches:
        starts = np.flatnonzero(run_starts(batch["block"].to_numpy()))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def encode(docs: DataFrame, definition: str, block_bytes: int = 128 << 20) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, token ``ids`` and the same ids ``packed`` as little-endian uint32.

    ``definition`` comes from ``read_tokenizer``. No special tokens, truncation or padding are applied. A block consists
    of whole input partitions with about ``block_bytes`` of text, and a task holds one block's distinct words at a time.

    Null or empty text produces no tokens. Null document ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    definition_bc = sc.broadcast(definition)
    n_blocks = sc.defaultParallelism * max(
        ceil(total_text_bytes(docs) / block_bytes / sc.defaultParallelism), 1
    )
    words_df = docs.select(
        (spark_partition_id() % n_blocks).alias("block"),
        col("doc_id").cast("long"),
        regexp_extract_all(
            make_valid_utf8(coalesce("text", lit(""))), lit(_WORD), 0
        ).alias("words"),
    )
    lookup_df = _word_table(words_df, n_blocks, definition_bc).select(
        explode("blocks").alias("block"), "word", "ids"
    )

    def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_batches in groupby(
            _split_by_block(batches), lambda batch: batch["block"][0]
        ):
            lookup_batches = []
            for batch in block_batches:
                lookup_batches.append(
                    batch.select(["word", "ids"]).filter(batch["parcel"].is_null())
                )
                for payload in batch["parcel"].drop_null():
                    lookup_batches = (
                        [pa.concat_batches(lookup_batches)]
                        if len(lookup_batches) > 1
                        else lookup_batches
                    )
                    yield _join_by_position(
                        payload.as_buffer(), lookup_batches[0], definition_bc
                    )
                    pa.default_memory_pool().release_unused()

    union_df = lookup_df.unionByName(
        _pack_batches(words_df), allowMissingColumns=True
    ).repartitionById(n_blocks, "block")
    lookup_first_df = union_df.sortWithinPartitions(
        2 * col("block") + col("parcel").isNotNull().cast("int")
    )
    return lookup_first_df.mapInArrow(
        join_blocks, "doc_id long, ids array<int>, packed binary"
    )


def build_vocab_table(definition: str) -> pa.Table:
    """Build a vocabulary table mapping each token ``id`` to its bytes (``piece``)."""
    # Byte-level vocabularies map printable Latin-1 bytes to themselves and all others to code points starting at 256.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    vocab = _load_tokenizer(definition).get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocab
    ]
    return pa.table({"id": pa.array(vocab.values(), pa.int32()), "piece": pieces})


def decode(encoded_df: DataFrame, definition: str) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    The vocabulary table is small, so it is broadcast and hash-joined to the token ids within each batch.
    This avoids both a shuffle and exploding the tokens into rows.

    Null and unknown ids are skipped, and invalid UTF-8 becomes the replacement character. An existing
    ``text`` column is overwritten, and all other columns pass through.
    """
    configure_arrow_batch_size(encoded_df.sparkSession)
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(
        build_vocab_table(definition)
    )

    def decode_chunk(ids: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(ids.flatten(), vocab_bc.value["id"])
        pieces = (
            vocab_bc.value["piece"].combine_chunks().take(vocab_indices).fill_null(b"")
        )
        return pc.binary_join(
            to_list_array(ids.value_lengths().fill_null(0).to_numpy(), pieces), b""
        )

    @arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        slices = bounded_slices(
            ids.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_CHUNK
        )
        return pa.chunked_array(
            [decode_chunk(ids[row_slice]) for row_slice in slices], pa.binary()
        ).combine_chunks()

    return encoded_df.withColumn(
        "text", make_valid_utf8(decode_udf("ids").cast("string"))
    ).drop("ids")
