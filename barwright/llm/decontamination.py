"""Detect benchmark questions and answers in training documents with an Aho-Corasick automaton.

Benchmark items and documents use the same normalisation: A to Z are lower-cased, and words are split on
non-alphanumeric ASCII characters. The word windows (n-grams) of all items are compiled into one automaton. Each
document is scanned once, with no shuffle, and the matches are mapped back to offsets in the original text.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    translate,
    xxhash64,
)

from barwright.llm.corpus import (
    make_batch_udf,
    join_by_computed_key,
    text_or_empty,
    unicode_of,
    unpack_rows,
)
from barwright.operators.joins import LookupTable
from barwright.session import checkpoint, checkpoint_and_measure

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Find benchmark matches, adding ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to every document.

    A window is ``window_words`` consecutive words from one of an item's ``fields``, such as its question or answer,
    or the whole field if it is shorter. ``n_hit`` counts the words covered by any matching window. ``spans`` are the
    contiguous ranges of those words, as word indices and as code point offsets in the original text, with exclusive
    ends. ``item_ids`` are the distinct ids of the matched items, sorted as strings; a null id becomes the empty
    string. Null texts have no words.

    The total window size is measured before broadcasting. An automaton needs about 50 times that much memory in each
    Python worker, so if the total exceeds ``automaton_bytes``, the windows are sharded across several automata. Each
    shard takes one scan, and the result is the same.
    """
    scanned_df = _scan_documents(
        docs,
        _extract_benchmark_windows(benchmark, fields, window_words),
        automaton_bytes,
    )
    matched_word_count = aggregate(
        "found.spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return unpack_rows(
        scanned_df,
        n_words=col("found.n_words"),
        n_hit=matched_word_count,
        item_ids=col("found.item_ids"),
        spans=col("found.spans"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Drop documents in which :func:`find_contamination` finds a match, and return the rest unchanged."""
    scanned_df = _scan_documents(
        docs,
        _extract_benchmark_windows(benchmark, fields, window_words),
        automaton_bytes,
    )
    return unpack_rows(scanned_df.filter(size("found.spans") == 0))


def _extract_benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    texts_df = benchmark.select(
        item_id, explode(array(*map(unicode_of, fields))).alias("text")
    )
    words = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase),
        lit(_WORD_PATTERN.pattern),
        0,
    )
    start_positions = explode(
        sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    )
    exploded_df = (
        texts_df.select("item_id", words.alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", start_positions)
    )
    window = array_join(F.slice("words", col("start"), window_words), " ")
    return exploded_df.select(
        window.cast("binary").alias("window"), "item_id"
    ).distinct()


def _scan_documents(
    docs: DataFrame, windows_df: DataFrame, automaton_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in a ``found`` struct."""
    total_bytes = F.sum(octet_length("window") + octet_length("item_id"))
    windows_df, metrics = checkpoint_and_measure(windows_df, size=total_bytes)
    num_shards = max(math.ceil((metrics["size"] or 0) / automaton_bytes), 1)
    *prior_shards, last_shard = [
        windows_df.filter(
            pmod(xxhash64("window", "item_id"), lit(num_shards)) == shard_id
        )
        for shard_id in range(num_shards)
    ]
    empty_matches = {
        "spans": array().cast(_SPANS_SCHEMA),
        "item_ids": array().cast("array<string>"),
    }

    if prior_shards:
        digest = sha2(text_or_empty(), 256)
        scan_dfs = (
            docs.select(
                digest.alias("key"),
                _scan(shard, "text", **empty_matches).alias("found"),
            )
            for shard in prior_shards
        )
        matches_df = reduce(
            DataFrame.union,
            (
                checkpoint(scan_df.filter(size("found.spans") > 0).distinct())
                for scan_df in scan_dfs
            ),
        )
        merged_df = matches_df.groupBy("key").agg(
            *(
                flatten(collect_list(f"found.{name}")).alias(name)
                for name in empty_matches
            )
        )
        packed_df = join_by_computed_key(docs, digest, LookupTable(merged_df, "key"))
        prior_matches = {
            name: coalesce(name, empty_array)
            for name, empty_array in empty_matches.items()
        }
    else:
        packed_df = docs.select(struct("*").alias("row"))
        prior_matches = empty_matches
    return packed_df.select(
        "row", _scan(last_shard, "row.text", **prior_matches).alias("found")
    )


def _scan(windows_df: DataFrame, text: str, spans: Column, item_ids: Column) -> Column:
    """Search a text column for the given windows, merging in the ``spans`` and ``item_ids`` from other shards."""
    broadcast_automaton = windows_df.sparkSession.sparkContext.broadcast(
        _build_automaton(windows_df)
    )

    def search_batch(*columns: list) -> Iterator[tuple]:
        return (
            _find_matches(broadcast_automaton.value, *row)
            for row in zip(*columns, strict=True)
        )

    search_udf = make_batch_udf(
        search_batch, f"n_words long, item_ids array<string>, spans {_SPANS_SCHEMA}"
    )
    return search_udf(unicode_of(text).cast("binary"), spans, item_ids)


def _build_automaton(windows_df: DataFrame) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, item_id in windows_df.collect():
        pattern = _join_and_pad_words(window)
        num_words, item_ids = automaton.get(pattern, (window.count(b" ") + 1, []))
        item_ids.append(item_id)
        automaton.add_word(pattern, (num_words, item_ids))
    automaton.make_automaton()
    return automaton


def _join_and_pad_words(words: bytes) -> str:
    """Decode as one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _find_matches(
    automaton: ahocorasick.Automaton,
    text: bytes,
    spans: Iterable[dict],
    item_ids: Iterable[str],
) -> tuple:
    words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
    matches = (
        list(automaton.iter(_join_and_pad_words(b" ".join(words))))
        if len(automaton)
        else []
    )
    word_ranges = [(span["first_word"], span["end_word"]) for span in spans]
    if matches:
        word_end_offsets = np.cumsum([len(word) + 1 for word in words])
        end_indices = (
            np.searchsorted(word_end_offsets, [offset for offset, _ in matches]) + 1
        )
        word_ranges += [
            (end - num_words, end)
            for end, (_, (num_words, _)) in zip(
                end_indices.tolist(), matches, strict=True
            )
        ]
    matched_item_ids = set(item_ids).union(*(ids for _, (_, ids) in matches))
    return (
        len(words),
        sorted(matched_item_ids),
        _to_text_spans(text.decode(), word_ranges) if word_ranges else [],
    )


def _to_text_spans(
    text: str, word_ranges: list[tuple[int, int]]
) -> list[dict[str, int]]:
    """Merge adjacent or overlapping word index ranges and map them to character offsets in the text."""
    merged_ranges = []
    for start, end in sorted(word_ranges):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    word_offsets = [word.span() for word in _WORD_PATTERN.finditer(text)]
    return [
        {
            "first_word": start,
            "end_word": end,
            "start": word_offsets[start][0],
            "end": word_offsets[end - 1][1],
        }
        for start, end in merged_ranges
    ]
