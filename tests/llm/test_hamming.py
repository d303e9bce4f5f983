"""Tests for bit mask families and for clustering fingerprints by Hamming distance."""

import random
from itertools import combinations

import numpy as np
import pytest

from barwright.llm.hamming import (
    HammingSearch,
    covering_masks,
    pigeonhole_masks,
    signed,
)
from barwright.session import HOT_KEY_ROWS, checkpoint, overridden
from tests.llm.support import connected_components
from tests.support import make_df, collect_tuples


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("size", [None, 10, 10**6, 10**12])
def test_masks_cover_all_bit_differences_within_radius(radius, size):
    masks = np.array(
        pigeonhole_masks(radius, size) if size else covering_masks(radius), np.uint64
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)],
        np.uint64,
    )
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()


def test_masks_have_enough_bits_to_distinguish_fingerprints():
    assert min(mask.bit_count() for mask in covering_masks(3)) >= 32
    assert min(mask.bit_count() for mask in pigeonhole_masks(3, 2**36)) >= 36


def test_components_match_brute_force_when_buckets_are_split(spark):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    clustered = {
        centre ^ sum(1 << bit for bit in rng.sample(range(22), 4))
        for centre in centres
        for _ in range(70)
    }
    values = clustered | {rng.getrandbits(64) for _ in range(100)}
    components = connected_components(values, lambda a, b: (a ^ b).bit_count() <= 3)
    roots = {
        signed(value): min(map(signed, component))
        for value, component in components.items()
    }

    search = HammingSearch(pigeonhole_masks(3, 1), 3, tile=2)
    fingerprints_df = make_df(
        spark, "fingerprint bigint", [(value,) for value in roots]
    )
    assert set(collect_tuples(search.screen(fingerprints_df))) == {
        (signed(value),) for value in values if len(components[value]) > 1
    }
    with overridden(spark, {HOT_KEY_ROWS.name: 4}):
        candidates_df = checkpoint(search.screen(fingerprints_df))
        result_df = search.groups(
            candidates_df.selectExpr("fingerprint", "fingerprint AS node")
        )
    assert dict(collect_tuples(result_df)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_large_near_duplicate_cluster_avoids_quadratic_pair_count(spark):
    pair_counts = []

    def record_pair_count(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df

    cluster_df = spark.range(3000, numPartitions=1).selectExpr(
        "id % 2 AS fingerprint", "id AS node"
    )
    search = HammingSearch(pigeonhole_masks(3, 1), 3, confirm=record_pair_count)
    assert dict(collect_tuples(search.groups(cluster_df))) == dict.fromkeys(
        range(1, 3000), 0
    )
    assert sum(pair_counts) <= 3000 * len(search.masks)
