"""Language identification with bit-sliced Bloom filters of character n-grams.

All filters use the same hash functions, so each slot stores one bit per language, and the bitwise AND
of an n-gram's slots gives every language whose filter contains it. A text is assigned the language that
matches the largest fraction of its n-grams, after correcting for expected false positives.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitide.llm.arrays import Words, bounded_slices, hash_char_ngrams, segment_sums
from lexitide.llm.documents import map_texts, text_or_empty
from lexitide.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 3, 4, 5)
PROBES = 3
MAX_LANGUAGES = 256
_PAGE_BITS = 14
_SLICE_BYTES = 2 << 20
_MAX_BUFFERED_NGRAMS = 1_000_000


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters, where bit ``i`` of each row of ``slots`` belongs to ``languages[i]``.

    Languages are sorted by amount of training text, descending.
    """

    languages: list[str]
    slots: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the estimated false positive rate of each language's Bloom filter."""
        set_bit_counts = [
            np.count_nonzero(self.slots[:, bit // 8] & 1 << bit % 8)
            for bit in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / len(self.slots)) ** PROBES


def fit_language_filters(
    docs: DataFrame,
    slot_bits: int = 22,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.125,
) -> LanguageFilters:
    """Fit one Bloom filter per language on the full ``text`` of every row with a non-null ``lang``.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_frequency``,
    and at least ``min_ratio`` times its highest relative frequency in any language. The first threshold bounds
    the filter's load regardless of corpus size, and the second excludes quotations and mislabelled text.
    Each filter has ``2 ** slot_bits`` bits. Raises ``ValueError`` for more than :data:`MAX_LANGUAGES` languages.
    """
    if not _PAGE_BITS <= slot_bits <= 32:
        raise ValueError(f"slot_bits must lie between {_PAGE_BITS} and 32")
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    language_sizes = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(F.desc("total"), "lang")
    )
    totals = dict(language_sizes.head(MAX_LANGUAGES + 1))
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    bytes_per_slot = (len(totals) + 7) // 8
    slots = np.zeros((1 << slot_bits, bytes_per_slot), np.uint8)
    if not totals:
        return LanguageFilters([], slots)

    bit = (F.array_position(F.lit(list(totals)), F.col("lang")) - 1).cast("int")
    frequency = F.col("n") / F.lit([float(total) for total in totals.values()])[bit]
    frequent_ngrams = (
        counts.select("gram", bit.alias("bit"), frequency.alias("share"))
        .filter(F.col("share") >= min_frequency)
        .withColumn("largest", F.max("share").over(Window.partitionBy("gram")))
        .filter(F.col("share") >= min_ratio * F.col("largest"))
    )
    hash_halves = F.col("gram").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("gram", 32)
    set_bits = frequent_ngrams.select(
        "bit", F.explode(F.array(*_probe_slots(*hash_halves, len(slots)))).alias("slot")
    )
    pages = set_bits.withColumn("page", F.shiftright("slot", _PAGE_BITS)).groupBy(
        "page"
    )
    for page, page_bytes in pages.applyInArrow(
        lambda rows: _fill_page(rows, bytes_per_slot), "page long, slots binary"
    ).collect():
        slots[page << _PAGE_BITS : page + 1 << _PAGE_BITS] = np.frombuffer(
            page_bytes, np.uint8
        ).reshape(-1, bytes_per_slot)
    return LanguageFilters(list(totals), slots)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict each row's language as ``(doc_id, lang_pred, score)``, in one pass without a shuffle.

    ``score`` is the fraction of the text's n-grams found in the predicted language's filter, corrected for
    false positives, from 0 to 1. Ties go to the language with more training text. The result is ``und`` with
    score 0 if the text is null or has no letters, or if ``filters`` has no languages. Null and duplicate ids
    pass through. Other columns are ignored. Empty input produces empty output.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(
        (*filters, filters.false_positive_rates())
    )
    return map_texts(
        docs,
        lambda: partial(_predict, *broadcast_filters.value),
        "lang_pred string, score double",
        slice_bytes=_SLICE_BYTES,
    )


def _extract_letter_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words with non-letters removed. Words without letters become empty strings."""
    return Words.split(texts).rewritten(
        lambda words: pc.utf8_lower(pc.replace_substring_regex(words, r"\PL+", ""))
    )


def _has_letters(words: Words) -> np.ndarray:
    return pc.binary_length(words.distinct).to_numpy() > 0


def _probe_slots(low, high, n_slots: int) -> list:
    """Compute slot indices by double hashing the low and high halves of n-gram hashes (columns or arrays)."""
    return [(low + probe * high) % n_slots for probe in range(PROBES)]


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts by language, flushing whenever the buffer exceeds its limit."""
    buffered_counts: dict[str, pa.Table] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while buffered_counts:
            lang, counts = buffered_counts.popitem()
            yield from counts.add_column(
                0, "lang", pa.repeat(lang, len(counts))
            ).to_batches()

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = (
                batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.string())
            )
            for chunk in bounded_slices(
                pc.binary_length(texts).to_numpy(), _SLICE_BYTES
            ):
                words = _extract_letter_words(texts[chunk])
                word_counts = np.bincount(
                    words.codes, minlength=len(words.distinct)
                ) * _has_letters(words)
                tables = [buffered_counts[lang]] if lang in buffered_counts else []
                for grams, offsets in hash_char_ngrams(words.distinct, NGRAM_ORDERS):
                    tables.append(
                        pa.table(
                            {
                                "gram": grams.view(np.int64),
                                "n": np.repeat(word_counts, np.diff(offsets)),
                            }
                        )
                    )
                summed = (
                    pa.concat_tables(tables)
                    .group_by("gram", use_threads=False)
                    .aggregate([("n", "sum")])
                )
                counts = pa.table({"gram": summed["gram"], "n": summed["n_sum"]})
                buffered_counts[lang] = counts.filter(pc.greater(counts["n"], 0))
                if sum(map(len, buffered_counts.values())) > _MAX_BUFFERED_NGRAMS:
                    yield from flush()
    yield from flush()


def _fill_page(rows: pa.Table, bytes_per_slot: int) -> pa.Table:
    page = np.zeros((1 << _PAGE_BITS, 8 * bytes_per_slot), bool)
    page[rows["slot"].to_numpy() % len(page), rows["bit"].to_numpy()] = True
    return pa.table(
        {
            "page": rows["page"][:1],
            "slots": [np.packbits(page, bitorder="little").tobytes()],
        }
    )


def _predict(
    languages: list[str], slots: np.ndarray, chance: np.ndarray, texts: pa.Array
) -> list:
    if not languages:
        return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
    words = _extract_letter_words(texts)
    ngrams_per_word = np.zeros(len(words.distinct), np.int64)
    hits = np.zeros((len(languages), len(words.distinct)), np.int32)
    for grams, offsets in hash_char_ngrams(words.distinct, NGRAM_ORDERS):
        hash_halves = (grams & np.uint64(0xFFFFFFFF)).view(np.int64), (
            grams >> np.uint64(32)
        ).view(np.int64)
        masks = reduce(
            np.bitwise_and,
            (
                slots.take(indices, axis=0)
                for indices in _probe_slots(*hash_halves, len(slots))
            ),
        )
        ngrams_per_word += np.diff(offsets)
        for bit, lang_hits in enumerate(hits):
            lang_hits += segment_sums(masks[:, bit // 8] >> bit % 8 & 1, offsets)

    has_letters = _has_letters(words)
    ngrams_per_text = words.total(ngrams_per_word * has_letters)
    hit_rates = (
        np.stack([words.total(lang_hits * has_letters) for lang_hits in hits], axis=1)
        / np.maximum(ngrams_per_text, 1)[:, None]
    )
    scores = np.clip((hit_rates - chance) / np.maximum(1 - chance, 1e-9), 0, 1)
    predicted_indices = np.where(
        ngrams_per_text > 0, scores.argmax(axis=1), len(languages)
    )
    return [
        pa.array([*languages, UNDETERMINED]).take(predicted_indices),
        scores.max(axis=1),
    ]
