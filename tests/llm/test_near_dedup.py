"""Tests for near-duplicate document detection against a brute-force pairwise reference."""

import re
from collections import Counter

import xxhash

from barwright.llm.hamming import signed
from barwright.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    connected_components,
    documents,
    majority_bits,
    nulls_first,
    generate_text,
    make_near_duplicate,
)
from tests.support import collect_tuples

ROWS = [
    *(
        (
            100 * seed + variant,
            make_near_duplicate(generate_text(seed, 600), variant, variant % 4),
        )
        for seed in range(4)
        for variant in range(15)
    ),
    *[
        (500, "One\x0bTwo"),
        (501, "one  two"),
        (502, "É b c"),
        (503, "é b c"),
        (504, "single"),
    ],
    *EDGE_CASE_ROWS,
]


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    return majority_bits(
        [xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    )


FINGERPRINTS = {doc_id: fingerprint(text) for doc_id, text, *_ in ROWS}
DUPLICATE_GROUPS = connected_components(
    FINGERPRINTS, lambda a, b: (FINGERPRINTS[a] ^ FINGERPRINTS[b]).bit_count() <= 3
)


def test_fingerprints_and_components_match_brute_force(spark):
    assert any(
        len({FINGERPRINTS[member] for member in group}) > 3
        for group in DUPLICATE_GROUPS.values()
    )
    expected = [
        (
            doc_id,
            signed(FINGERPRINTS[doc_id]),
            min(DUPLICATE_GROUPS[doc_id] - {None}, default=None),
        )
        for doc_id, *_ in ROWS
    ]
    assert Counter(collect_tuples(near_duplicates(documents(spark, ROWS)))) == Counter(
        expected
    )


def test_keeps_one_row_per_group_without_broadcast_joins(spark, finely_split):
    docs_df = documents(spark, ROWS + [ROWS[0]] * 40)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(collect_tuples(deduped_df, "doc_id")) == Counter(
        {(min(group, key=nulls_first),) for group in DUPLICATE_GROUPS.values()}
    )
