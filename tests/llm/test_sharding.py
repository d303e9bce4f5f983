"""Tests for minimax sharding against a dynamic programming reference solution."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from barwright.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, records, collect_tuples


def min_shard_capacity(sizes, num_shards):
    prefix_sums = list(accumulate(sizes, initial=0))
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            min(
                max(best[split], prefix_sums[end] - prefix_sums[split])
                for split in range(end + 1)
            )
            for end in range(len(prefix_sums))
        ]
    return best[-1]


@pytest.mark.parametrize(
    ("shards", "reach", "copies", "fan_out_bits"),
    [
        (8, 2**63, 0, 3),
        (5, 500, 0, 2),
        (8, 2**63, 100, 10),
        (1, 9, 0, 10),
        (40, 2**40, 0, 3),
    ],
)
def test_contiguous_sharding_minimizes_max_shard_size(
    spark, shards, reach, copies, fan_out_bits
):
    rng = random.Random(shards)
    rows = [
        (rng.randrange(-reach, reach), int(rng.paretovariate(2) * 50))
        for _ in range(200)
    ]
    rows += [rows[0]] * copies + [(None, None)]
    sharded_df = assign_shards(
        make_df(spark, "position bigint, size bigint", rows), shards, fan_out_bits
    )
    assignments = sorted(
        collect_tuples(sharded_df, "shard", "slot", "position", "size")
    )

    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_position = defaultdict(set)
    for shard, slot, position, size in assignments:
        group_sizes[position] += size
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
        shards_by_position[position].add(shard)
    assert len(assignments) == len(rows)
    assert list(group_sizes) == sorted(group_sizes)
    assert set(shard_sizes) <= set(range(shards))
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_position.values())
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(shard_sizes.values()) == min_shard_capacity(group_sizes.values(), shards)


def test_skewed_group_leaves_other_shards_balanced(spark):
    rows = [(position, 1) for position in range(701) if position != 300] + [
        (300, 1)
    ] * 350
    sharded_df = assign_shards(make_df(spark, "position bigint, size bigint", rows), 8)
    assert (
        collect_tuples(sharded_df.groupBy("shard").count().sort("shard"), "count")
        == [(100,)] * 3 + [(350,)] + [(100,)] * 4
    )


def test_writes_complete_documents_in_slot_order(spark, tmp_path, finely_split):
    rows = [
        *((doc_id, generate_text(doc_id % 20, 3000)) for doc_id in range(30)),
        *EDGE_CASE_ROWS,
        *[(7, "a flood")] * 60,
    ]
    docs_df = documents(spark, rows)
    sharded_df = shard_documents(docs_df, 2)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    write_shards(sharded_df, tmp_path / "shards")

    written_rows = []
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert (
            [row.pop("slot") for row in shard_rows]
            == list(range(len(shard_rows)))
            != []
        )
        written_rows += shard_rows
    assert Counter(map(str, written_rows)) == Counter(map(str, records(docs_df)))
