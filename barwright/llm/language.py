"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and store one bit per language in
each slot, so the AND of an n-gram's slots is the bitmask of all languages that contain it. The predicted language is
the one with the highest match ratio after correcting for its filter's false positive rate.
"""

import random
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, desc

from barwright.llm.characters import TextBlock, iter_text_blocks
from barwright.llm.corpus import make_batch_udf, sample_by_class, unicode_of
from barwright.operators.joins import lookup_join
from barwright.session import checkpoint_compactly

UNDETERMINED = "und"
# Limits the filters to 32 bytes per slot, since they are broadcast to every executor.
MAX_LANGUAGES = 256

_POSITIONS_PER_BATCH = 2**16
_CHUNKS_PER_COUNT_BATCH = 64
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class BloomFilterConfig:
    """Bloom filter parameters: the n-gram lengths, log2 of the slot count, and the number of probes per n-gram."""

    orders: tuple[int, ...] = (1, 3, 4, 5)
    slot_bits: int = 22
    probes: int = 2

    def slots(self, ngram_hashes: np.ndarray) -> list[np.ndarray]:
        """Map n-gram hashes to slot indices, using one multiply-shift hash function per probe."""
        multipliers = (
            np.uint64(random.Random(probe).getrandbits(64) | 1)
            for probe in range(self.probes)
        )
        return [
            ((ngram_hashes * multiplier) >> np.uint64(64 - self.slot_bits)).view(
                np.int64
            )
            for multiplier in multipliers
        ]

    def ngrams(self, block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (text indices, hashes) for the n-grams of each word, including its two boundaries."""
        text_indices = np.repeat(
            np.arange(len(block), dtype=np.int32), np.diff(block.bounds)
        )
        max_order = max(self.orders)
        for start in range(0, len(text_indices), _POSITIONS_PER_BATCH):
            batch_text_indices = text_indices[start : start + _POSITIONS_PER_BATCH]
            size = len(batch_text_indices)
            symbols = np.pad(
                block.symbols[start : start + size + max_order], (0, max_order)
            ).astype(np.uint64)
            in_word = symbols != 0
            hashes = np.zeros(size, np.uint64)
            interior_in_word = np.ones(size, bool)
            for order in range(1, max_order + 1):
                hashes = (
                    hashes * _HASH_BASE
                    + symbols[order - 1 : order - 1 + size]
                    + np.uint64(1)
                )
                if order > 2:
                    interior_in_word &= in_word[order - 2 : order - 2 + size]
                if order in self.orders:
                    valid_positions = np.flatnonzero(
                        interior_in_word if order > 2 else in_word[:size]
                    )
                    yield batch_text_indices.take(valid_positions), hashes.take(
                        valid_positions
                    )


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Bloom filters for ``languages``, most frequent first. Each of the ``planes`` packs eight into a byte per slot."""

    languages: Sequence[str]
    planes: np.ndarray
    shape: BloomFilterConfig

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's filter from its fill ratio."""
        set_bit_counts = [
            np.count_nonzero(self.planes[index // 8] & (1 << index % 8))
            for index in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / self.planes.shape[1]) ** self.shape.probes

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its ``score``, the n-gram match ratio corrected for false positives.

        Only ``text`` is read. Texts that are null or have no letters get ``und`` and 0, as do all texts if the model
        has no languages. Ties go to the language with more labelled documents.
        """
        shape = self.shape
        languages = self.languages
        fp_rates = self.false_positive_rates()
        broadcast_planes = docs.sparkSession.sparkContext.broadcast(self.planes)

        def predict_batch(texts: list[str]) -> Iterator[tuple[str, float]]:
            for block in iter_text_blocks(texts, _normalize_letter):
                match_ratios = _compute_match_ratios(
                    block, broadcast_planes.value, shape
                )[:, : len(languages)]
                scores = (match_ratios - fp_rates) / np.maximum(
                    1 - fp_rates, np.finfo(float).eps
                )
                for index, row in enumerate(scores):
                    if languages and any(map(str.isalpha, block.text(index))):
                        yield languages[row.argmax()], min(max(row.max(), 0.0), 1.0)
                    else:
                        yield UNDETERMINED, 0.0

        prediction = make_batch_udf(predict_batch, "lang string, score double")(
            unicode_of()
        )
        return docs.withColumns(
            {"lang_pred": prediction["lang"], "score": prediction["score"]}
        )


def fit_language_filters(
    labelled_docs: DataFrame,
    sample_size: int = 10_000,
    min_share: float = 0.2,
    shape: BloomFilterConfig | None = None,
) -> LanguageFilters:
    """Fit filters on rows with a non-null ``lang``, sampling up to about ``sample_size`` documents per language.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_share`` times its
    maximum across languages. This prevents quotations and label noise from adding every n-gram to every filter.
    """
    shape = shape or BloomFilterConfig()
    labelled_docs = labelled_docs.select(
        "doc_id", "lang", unicode_of().alias("text")
    ).where(col("lang").isNotNull())
    doc_counts = dict(
        labelled_docs.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The filters hold at most {MAX_LANGUAGES} languages")
    languages = list(doc_counts)

    ngram_counts = _count_ngrams(
        sample_by_class(labelled_docs, "lang", doc_counts, sample_size),
        languages,
        shape,
    )
    totals = ngram_counts.groupBy("language").agg(F.sum("count").alias("total"))
    rates = lookup_join(ngram_counts, totals, "language").withColumn(
        "rate", col("count") / col("total")
    )
    language_ngrams = rates.withColumn(
        "highest", F.max("rate").over(Window.partitionBy("gram"))
    ).where(col("rate") >= min_share * col("highest"))
    return LanguageFilters(
        languages,
        _build_bit_planes(
            language_ngrams.select("language", "gram"), len(languages), shape
        ),
        shape,
    )


def _normalize_letter(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for any other character."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _count_ngrams(
    labelled_docs: DataFrame, languages: Sequence[str], shape: BloomFilterConfig
) -> DataFrame:
    def count_partition_ngrams(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                chunks = (
                    hashes
                    for block in iter_text_blocks(texts, _normalize_letter)
                    for _, hashes in shape.ngrams(block)
                )
                while chunk_batch := list(islice(chunks, _CHUNKS_PER_COUNT_BATCH)):
                    unique_hashes, counts = np.unique(
                        np.concatenate(chunk_batch).view(np.int64), return_counts=True
                    )
                    yield pd.DataFrame(
                        {
                            "language": languages.index(lang),
                            "gram": unique_hashes,
                            "count": counts,
                        }
                    )

    partial_counts = labelled_docs.select("lang", "text").mapInPandas(
        count_partition_ngrams, "language int, gram long, count long"
    )
    return checkpoint_compactly(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )


def _build_bit_planes(
    language_ngrams: DataFrame, num_languages: int, shape: BloomFilterConfig
) -> np.ndarray:
    """Set the filter bits for each n-gram. Spark ORs them into 64-bit words, which bounds the rows collected."""

    def compute_bit_positions(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plane, bit = np.divmod(batch["language"].to_numpy(np.int64), 8)
            for slot in shape.slots(batch["gram"].to_numpy().view(np.uint64)):
                word, byte = np.divmod((plane << shape.slot_bits) + slot, 8)
                yield pd.DataFrame(
                    {"word": word, "bits": np.int64(1) << (8 * byte + bit)}
                )

    packed_words = (
        language_ngrams.mapInPandas(compute_bit_positions, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    planes = np.zeros((max(-(-num_languages // 8), 1), 2**shape.slot_bits), np.uint8)
    planes.reshape(-1).view("<i8")[packed_words[0].to_numpy()] = packed_words[
        1
    ].to_numpy()
    return planes


def _compute_match_ratios(
    block: TextBlock, planes: np.ndarray, shape: BloomFilterConfig
) -> np.ndarray:
    """Return the fraction of each text's n-grams that match each language's filter."""
    hits = np.zeros((len(block), len(planes), 8))
    ngram_counts = np.zeros(len(block))
    for text_indices, hashes in shape.ngrams(block):
        if not len(text_indices):
            continue
        text_slice, slots = slice(text_indices[0], text_indices[-1] + 1), shape.slots(
            hashes
        )
        row_offsets = (text_indices - text_slice.start) * 256
        for index, plane in enumerate(planes):
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            histograms = np.bincount(
                row_offsets + masks,
                minlength=256 * (text_slice.stop - text_slice.start),
            ).reshape(-1, 256)
            hits[text_slice, index] += histograms @ _BYTE_TO_BITS
        ngram_counts[text_slice] += histograms.sum(axis=1)
    return hits.reshape(len(block), -1) / np.maximum(ngram_counts, 1)[:, None]
