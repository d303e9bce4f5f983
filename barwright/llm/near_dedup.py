"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing.

The search reads each text once and never shuffles it. Fingerprints are deduplicated first, so any number of exact
duplicates costs the same to search as a single document.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from barwright.llm.corpus import (
    make_batch_udf,
    join_by_computed_key,
    row_key,
    text_or_empty,
    unpack_rows,
)
from barwright.llm.hamming import FINGERPRINT_BITS, HammingSearch, covering_masks
from barwright.operators.joins import LookupTable, lookup_join
from barwright.session import checkpoint_compactly

_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def simhash(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of ``text`` as a long.

    ASCII letters are lower-cased and the text is split on ASCII whitespace. Each shingle of ``shingle_words`` words,
    or the whole text if shorter, is hashed with XXH64. A bit is set if it is set in over half of those hashes, so a
    text without words gets 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> Iterator[tuple[int]]:
        return (
            (_compute_fingerprint(text.lower().split(), shingle_words),)
            for text in texts
        )

    return make_batch_udf(compute_fingerprints, "bits long")(
        text_or_empty().cast("binary")
    )["bits"]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and every such link is found.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null. Null and
    empty texts have fingerprint 0 and are linked like any other text.
    """
    fingerprints = checkpoint_compactly(
        docs.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    clustered_docs = _with_component_representative(fingerprints, "doc_id", max_bits)
    return clustered_docs.select(
        "doc_id", "fingerprint", coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep exactly one row per connected component, the one with the smallest id (nulls first), with all columns."""
    key = row_key(docs)
    fingerprints = checkpoint_compactly(
        docs.select(key.alias("key"), simhash(shingle_words).alias("fingerprint"))
    )
    component_members = _with_component_representative(
        fingerprints, "key", max_bits
    ).filter(col("first").isNotNull())
    key_counts = component_members.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_lookup = LookupTable(
        key_counts.filter(~col("stays") | (col("count") > 1)).select("key", "stays"),
        "key",
    )

    unique_docs = unpack_rows(
        join_by_computed_key(docs, key, duplicate_lookup, "left_anti")
    )
    duplicated_representatives = duplicate_lookup.rows.filter("stays")
    if duplicated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        unpack_rows(
            join_by_computed_key(
                docs, key, LookupTable(duplicated_representatives, "key"), "left_semi"
            ).dropDuplicates(["key"])
        )
    )


def _with_component_representative(
    fingerprints: DataFrame, id_column: str, max_bits: int
) -> DataFrame:
    """Add ``first``, the smallest ``id_column`` value in the row's component, or null for single-row components."""
    distinct_fingerprints = checkpoint_compactly(
        fingerprints.groupBy("fingerprint").agg(
            F.min(id_column).alias("first"), count("*").alias("rows")
        )
    )
    search = HammingSearch(covering_masks(max_bits), max_bits)
    candidates = checkpoint_compactly(search.screen(distinct_fingerprints)).withColumn(
        "node", col("fingerprint")
    )
    roots = search.groups(candidates).toDF("fingerprint", "root")

    fingerprint_roots = lookup_join(
        distinct_fingerprints, roots, "fingerprint", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    components = fingerprint_roots.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    representatives = lookup_join(
        fingerprint_roots.select("fingerprint", "root"),
        components.filter("rows > 1").drop("rows"),
        "root",
    )
    return lookup_join(
        fingerprints, representatives.drop("root"), "fingerprint", "left"
    )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shifted_words = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(
            xxh64_intdigest,
            map(b" ".join, zip(*shifted_words, strict=False)),
            repeat(_SEED),
        ),
        "<u8",
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])
