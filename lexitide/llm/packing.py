"""Sequence packing: concatenate all documents' tokens and split the stream into fixed-length sequences."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lexitide.llm.arrays import (
    WordCache,
    Words,
    to_list_array,
    bounded_slices,
    from_raw_bytes,
    list_offsets,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
)
from lexitide.llm.documents import SLICE_BYTES, map_texts
from lexitide.sources.scratch import materialize

ID_BYTES = 4
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 512
_PIECES_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_path: str | Path, length: int = 1024, separator: int = 0
) -> DataFrame:
    """Pack documents into fixed-length sequences, returning one row (a piece) per document and sequence.

    Each document is encoded with the byte-level ``tokenizers`` file at ``tokenizer_path`` and terminated
    with ``separator``. A piece holds ``length`` token ids, beginning at ``start`` in a document of
    ``doc_tokens`` tokens, and is placed at ``offset`` in sequence ``sequence_id``. ``ids`` stores them as
    little-endian unsigned 32-bit integers. Only the last sequence can be incomplete.

    The first pass tokenizes and materializes each document with its offset within its partition. A prefix
    sum over the partition totals makes the offsets global, and the second pass splits at sequence
    boundaries. Tokens are never shuffled, and because the offsets are materialized, a task retry cannot
    change them. Input order is preserved.

    A null or empty text encodes to just the separator. Every row is packed, including those with a null or
    duplicate id; ``sequence_id * length + offset - start`` distinguishes such rows. Other columns are
    ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if tokenizer.normalizer or not is_plain_byte_level:
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
    if length < 1 or not 0 <= separator < tokenizer.get_vocab_size():
        raise ValueError(
            "the length must be positive, and the separator an id of the vocabulary"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    stored_type = np.min_scalar_type(tokenizer.get_vocab_size() - 1).newbyteorder("<")
    tokenizer_broadcast = spark.sparkContext.broadcast(
        (tokenizer, _token_sizes(tokenizer))
    )

    tokenized = materialize(
        map_texts(
            docs,
            lambda: _PartitionTokenizer(
                *tokenizer_broadcast.value, separator, stored_type
            ),
            "part long, place long, doc_tokens long, ids binary",
            slice_bytes=_SLICE_BYTES,
        )
    )
    # Collects only one row per first-pass task.
    partition_totals = dict(
        sorted(tokenized.groupBy("part").sum("doc_tokens").collect())
    )
    partition_offsets = list(accumulate(partition_totals.values(), initial=0))[:-1]
    offsets_table = pa.table(
        {
            "part": pa.array(list(partition_totals), pa.int64()),
            "base": pa.array(partition_offsets, pa.int64()),
        }
    )
    with_offsets = tokenized.join(
        F.broadcast(spark.createDataFrame(offsets_table)), "part"
    )
    return with_offsets.selectExpr(
        "doc_id", "base + place AS place", "doc_tokens", "ids"
    ).mapInArrow(
        partial(_split_at_sequence_boundaries, length, stored_type),
        StructType([tokenized.schema["doc_id"], *StructType.fromDDL(_PIECES_SCHEMA)]),
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, padding: int = 0
) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into ``(sequence_id, n_tokens, ids, boundaries)``.

    ``boundaries`` lists each piece's ``(offset, doc_id, start, length)`` in order, for attention masks.
    A short sequence is padded to ``length`` unless its own length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(length)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.call_function(
            "rpad",
            ids,
            padded_length * ID_BYTES,
            F.lit(padding.to_bytes(ID_BYTES, "little")),
        ).alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


class _PartitionTokenizer:
    """Tokenizes a partition's texts in order, tracking each text's token offset within the partition."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        token_sizes: np.ndarray,
        separator: int,
        stored_type: np.dtype,
    ):
        self._ids_of = WordCache(partial(_encode_words, tokenizer, token_sizes))
        self._separator = separator
        self._stored_type = stored_type
        self._place = 0

    def __call__(self, texts: pa.Array) -> list:
        words = _split_before_spaces(texts)
        ids_per_text = words.concatenate(self._ids_of(words.distinct))
        offsets = list_offsets(ids_per_text)
        ids = np.insert(
            ids_per_text.flatten().to_numpy().astype(self._stored_type),
            offsets[1:],
            self._separator,
        )
        offsets += np.arange(len(offsets))
        doc_starts = self._place + offsets[:-1]
        self._place += len(ids)
        partition_ids = np.full(len(texts), TaskContext.get().partitionId())
        return [
            partition_ids,
            doc_starts,
            np.diff(offsets),
            from_raw_bytes(pa.binary(), ids, offsets * ids.itemsize),
        ]


def _split_before_spaces(texts: pa.Array) -> Words:
    """Split before each space that follows a visible one- or two-byte character.

    No byte-level token spans such a boundary.
    """
    data, offsets = raw_bytes(texts)
    follows_visible = (data[1:-1] > 0x20) & (data[1:-1] < 0x7F) | (data[:-2] >= 0xC3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (data[2:] == 0x20) & follows_visible
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words.of(
        from_raw_bytes(pa.string(), data, word_offsets),
        np.searchsorted(word_offsets, offsets),
    )


def _encode_words(
    tokenizer: Tokenizer, token_sizes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode words in chunks, recovering the word boundaries from the tokens' byte lengths."""
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    chunks = (
        word_list[start : start + _WORDS_PER_CALL]
        for start in range(0, len(word_list), _WORDS_PER_CALL)
    )
    encode = partial(
        tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
    )
    ids = np.fromiter(
        chain.from_iterable(encode([chunk])[0].ids for chunk in chunks), np.int32
    )
    return to_list_array(
        ids, np.searchsorted(lengths_to_offsets(token_sizes[ids]), raw_bytes(words)[1])
    )


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    sizes = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ],
        np.int32,
    )
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _split_at_sequence_boundaries(
    length: int, stored_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["ids"]).to_numpy(), SLICE_BYTES
        ):
            docs = batch[row_slice]
            doc_starts = docs["place"].to_numpy()
            doc_lengths = docs["doc_tokens"].to_numpy()
            n_pieces = (
                (doc_starts + doc_lengths - 1) // length - doc_starts // length + 1
            )
            doc_indices = parent_indices(lengths_to_offsets(n_pieces))
            sequence_ids = concat_ranges(doc_starts // length, n_pieces)
            piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * length)
            piece_ends = np.minimum(
                (doc_starts + doc_lengths)[doc_indices], (sequence_ids + 1) * length
            )
            ids = (
                raw_bytes(docs["ids"].cast(pa.binary()))[0]
                .view(stored_type)
                .astype("<u4")
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "start": piece_starts - doc_starts[doc_indices],
                    "length": piece_ends - piece_starts,
                    "doc_tokens": doc_lengths[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts - sequence_ids * length,
                    "ids": from_raw_bytes(
                        pa.binary(),
                        ids,
                        lengths_to_offsets(piece_ends - piece_starts) * ID_BYTES,
                    ),
                }
            )
