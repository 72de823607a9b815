"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy.

The vocabulary is a ``tokenizers`` JSON file for a BPE model that uses an end-of-word suffix and drops whitespace.
The ``tokenizers`` library is only used to normalize and pre-tokenize words missing from the task's cache;
merging and decoding are implemented here.
"""

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lexitide.llm.arrays import (
    WordCache,
    Words,
    to_list_array,
    code_points,
    list_offsets,
    parent_indices,
    run_start_mask,
)
from lexitide.llm.documents import Kernel, map_texts

_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 2 << 20


def encode_texts(
    docs: DataFrame, vocab_path: str | Path, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids)`` without shuffling, adding special tokens or truncating.

    ``with_decoded`` adds the ``decoded`` column of :func:`decode_ids` in the same pass. Special token
    strings in the text are encoded as those tokens. Null, empty and blank texts yield an empty array.
    Rows are encoded independently, so null and duplicate ``doc_id`` values pass through. Other columns
    are ignored, and empty input yields empty output.
    """
    tables = _Tables.read(vocab_path)

    def make_kernel() -> Kernel:
        cached_encoder = WordCache(_WordEncoder(tables))

        def encode(texts: pa.Array) -> list[pa.Array]:
            words = Words.split(texts)
            ids = words.concatenate(cached_encoder(words.distinct))
            return [ids, _decode(tables.tokens, ids)] if with_decoded else [ids]

        return encode

    result_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    return map_texts(docs, make_kernel, result_schema, slice_bytes=_SLICE_BYTES)


def decode_ids(encoded_df: DataFrame, vocab_path: str | Path) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows into ``(doc_id, decoded)``, joining tokens (including special ones) with spaces.

    Null and out-of-vocabulary token ids are skipped. A null array decodes to an empty string.
    """
    tokens = _Tables.read(vocab_path).tokens
    valid_ids = F.filter(
        F.coalesce("ids", F.array()),
        lambda token_id: token_id.between(0, len(tokens) - 1),
    )
    input_df = encoded_df.select("doc_id", valid_ids.alias("ids"))

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": _decode(tokens, batch["ids"])}
            )

    return input_df.mapInArrow(
        decode_batches, StructType([input_df.schema["doc_id"]]).add("decoded", "string")
    )


class Merges(NamedTuple):
    """BPE merge rules, stored as sorted pair keys, the rank of each key and the merged token id for each rank."""

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    longest_token: int

    @classmethod
    def of(cls, pairs: list[list[str]], ids: dict[str, int]) -> "Merges":
        left, right, merged = (
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64)
            .reshape(-1, 3)
            .T
        )
        merge_rank_by_id = np.full(max(ids.values()) + 1, -1)
        np.maximum.at(merge_rank_by_id, merged, np.arange(len(pairs)))
        if (
            np.maximum(merge_rank_by_id[left], merge_rank_by_id[right])
            >= np.arange(len(pairs))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = left << 32 | right
        ranks = np.argsort(keys)
        # Append a maximal sentinel key so that the binary search result needs no bounds check.
        keys = np.append(keys[ranks], np.iinfo(np.int64).max)
        ranks = np.append(ranks, _NO_MERGE)
        return cls(
            keys, ranks.astype(np.int32), merged.astype(np.int32), max(map(len, ids))
        )

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies and return the resulting ``(symbols, word_ids)``.

        ``word_ids`` holds the word index of each symbol and must be sorted in ascending order.
        """
        finished = [(symbols[:0], word_ids[:0])]
        symbols, ranks = symbols.copy(), self._rank_pairs(
            symbols, word_ids, np.arange(len(symbols))
        )
        while len(symbols):
            merge_positions, is_active = self._lowest_pairs(ranks, word_ids)
            finished.append((symbols[~is_active], word_ids[~is_active]))
            symbols[merge_positions] = self.products[ranks[merge_positions]]
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_positions] = is_stale[merge_positions - 1] = True
            is_active[merge_positions + 1] = False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale_positions = np.flatnonzero(is_stale[is_active])
            ranks[stale_positions] = self._rank_pairs(
                symbols, word_ids, stale_positions
            )
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _rank_pairs(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_pos: np.ndarray
    ) -> np.ndarray:
        right_pos = np.minimum(left_pos + 1, len(symbols) - 1)
        keys = symbols[left_pos].astype(np.int64) << 32 | symbols[right_pos]
        key_pos = np.searchsorted(self.keys, keys)
        has_rule = (
            (self.keys[key_pos] == keys)
            & (word_ids[left_pos] == word_ids[right_pos])
            & (right_pos > left_pos)
        )
        return np.where(has_rule, self.ranks[key_pos], _NO_MERGE)

    def _lowest_pairs(
        self, ranks: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions to merge in this pass and a mask of symbols whose words still have merges.

        Two pairs can only compete for a symbol if they are within the maximum token length of each other.
        Long words are therefore split into blocks of that length, and a pair is merged when no pair in its
        own or an adjacent block has a lower rank. This keeps the pass count nearly independent of word length.
        """
        positions = np.arange(len(ranks))
        word_starts = np.flatnonzero(run_start_mask(word_ids))
        word_lengths = np.diff(word_starts, append=len(ranks))
        is_active = np.repeat(
            np.minimum.reduceat(ranks, word_starts) < _NO_MERGE, word_lengths
        )

        block_starts = np.flatnonzero(
            (positions - np.repeat(word_starts, word_lengths)) % self.longest_token == 0
        )
        block_min = np.minimum.reduceat(ranks, block_starts)
        local_min = block_min.copy()
        continuation_blocks = np.flatnonzero(~run_start_mask(word_ids[block_starts]))
        local_min[continuation_blocks] = np.minimum(
            local_min[continuation_blocks], block_min[continuation_blocks - 1]
        )
        local_min[continuation_blocks - 1] = np.minimum(
            local_min[continuation_blocks - 1], block_min[continuation_blocks]
        )
        can_merge = (
            ranks == np.repeat(local_min, np.diff(block_starts, append=len(ranks)))
        ) & (ranks < _NO_MERGE)

        # Pairs overlap within a run of identical symbols, so merge every other pair starting from the left.
        candidates = np.flatnonzero(can_merge)
        run_starts = np.maximum.accumulate(positions * run_start_mask(ranks))[
            candidates
        ]
        return (
            candidates[can_merge[run_starts] & ((candidates - run_starts) % 2 == 0)],
            is_active,
        )


class _Tables(NamedTuple):
    """Tokenizer config and lookup tables shipped to each task. Their size is proportional to the vocabulary."""

    splitter: str
    specials: dict[str, int]
    alphabet: np.ndarray
    merges: Merges
    tokens: pa.Array

    @classmethod
    def read(cls, path: str | Path) -> "_Tables":
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        if (
            model["type"] != "BPE"
            or not suffix
            or spec["decoder"]
            or "ByteLevel" not in str(spec["pre_tokenizer"])
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE model with word ends and without a decoder"
            )
        chars = [token for token in vocab if len(token) == 1]
        alphabet = np.zeros((max(map(ord, chars)) + 1, 2), np.int32)
        alphabet[list(map(ord, chars))] = [
            (vocab[char], vocab[char + suffix]) for char in chars
        ]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        return cls(
            json.dumps(
                spec
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            ),
            special_tokens,
            alphabet,
            Merges.of(
                [
                    pair.split(" ") if isinstance(pair, str) else pair
                    for pair in model["merges"]
                ],
                vocab,
            ),
            pa.array([id_to_token[token_id] for token_id in range(len(id_to_token))]),
        )


class _WordEncoder:
    """Encodes strings containing no ASCII whitespace as lists of token ids."""

    def __init__(self, tables: _Tables):
        self._tables = tables
        self._splitter = Tokenizer.from_str(tables.splitter)
        longest_first = sorted(tables.specials, key=len, reverse=True)
        self._special = re.compile(
            "({})".format("|".join(map(re.escape, longest_first)) or "(?!)")
        )

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        py_strings = strings.to_numpy(zero_copy_only=False).tolist()
        if not self._special.search(" ".join(py_strings)):
            return self._encode_ordinary(py_strings)
        parts = pa.array([self._special.split(string) for string in py_strings])
        segments = Words.of(parts.flatten(), list_offsets(parts))
        special_ids = pa.array(
            [[token_id] for token_id in self._tables.specials.values()],
            pa.list_(pa.int32()),
        )
        matched_ids = special_ids.take(
            pc.index_in(segments.distinct, pa.array(list(self._tables.specials)))
        )
        return segments.concatenate(
            pc.coalesce(
                matched_ids, self._encode_ordinary(segments.distinct.to_pylist())
            )
        )

    def _encode_ordinary(self, strings: list[str]) -> pa.ListArray:
        if self._splitter.normalizer:
            strings = map(self._splitter.normalizer.normalize_str, strings)
        pre_tokenize = self._splitter.pre_tokenizer.pre_tokenize_str
        flat_words, word_offsets = [], [0]
        for string in strings:
            flat_words += [word for word, _ in pre_tokenize(string)]
            word_offsets.append(len(flat_words))
        words = Words.of(pa.array(flat_words, pa.string()), np.array(word_offsets))

        chars, offsets = code_points(words.distinct)
        is_word_end = np.zeros(len(chars), np.intp)
        is_word_end[offsets[1:] - 1] = 1
        ids, word_ids = self._tables.merges.apply(
            self._tables.alphabet[chars, is_word_end], parent_indices(offsets)
        )
        return words.concatenate(
            to_list_array(ids, np.searchsorted(word_ids, np.arange(len(offsets))))
        )


def _decode(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    return pc.binary_join(
        to_list_array(tokens.take(ids.flatten()), list_offsets(ids)), " "
    )
