"""Tests for capped water-filling allocation and sampling of full and fractional epochs."""

import random
from collections import Counter

import pytest

from barwright.llm.mixing import plan_mix
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import plans_run, records, collect_tuples


def assert_near_targets(allocation):
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in allocation:
        sampled_sizes[row["source"]] += row["size"] * row["copies"]
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], row["size"])
    for row in allocation:
        assert (
            abs(sampled_sizes[row["source"]] - row["target"])
            <= max_doc_sizes[row["source"]] / 2 + 1e-6
        )
        assert abs(row["copies"] - row["target"] / max(row["source_size"], 1)) < 1


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Of 1500 words, "Z" is capped first and "a" only after Z's excess is redistributed. The other two split 1000 at 1:5.
    sizes = {"Z": 100, "a": 150, "é": 250, None: 500}
    rows = [
        (1000 * n + i, "w " * 10, None, source)
        for n, source in enumerate(sizes)
        for i in range(sizes[source] // 10)
    ]
    with plans_run(spark) as plans:
        mix = plan_mix(documents(spark, rows), (5, 2, 1), budget=1.5, max_epochs=2)
        allocation = records(mix.allocation())
    targets = dict(collect_tuples(mix.sources(), "source", "target"))
    assert targets == pytest.approx({"Z": 200, "a": 300, "é": 1000 / 6, None: 5000 / 6})
    assert_near_targets(allocation)
    assert "EvalPython" not in "".join(plans)


def test_large_source_sampling_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (n, "w " * rng.randrange(40), None, "hot" if n % 9 else f"s{n % 4}")
        for n in range(5000)
    ]
    allocations = [
        records(
            plan_mix(
                documents(spark, rows).repartition(num_partitions),
                (3, 1),
                0.7,
                seed=seed,
            )
            .allocation()
            .sort("doc_id")
        )
        for num_partitions, seed in [(1, 0), (5, 0), (1, 1)]
    ]
    assert allocations[0] == allocations[1] != allocations[2]
    assert_near_targets(allocations[0])


def test_repeats_edge_case_rows_up_to_cap_when_budget_is_unreachable(
    spark, finely_split
):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, "", None, "wordless")])
    mixed_df = plan_mix(
        docs_df, {"a": 1, "b": 9, None: 2, "wordless": 5}, budget=50
    ).documents("epoch")
    assert mixed_df.columns == [*docs_df.columns, "epoch"]
    expected = [
        (*row, epoch) for row in EDGE_CASE_ROWS if row[3] != "é" for epoch in (0, 1)
    ]
    assert Counter(
        collect_tuples(mixed_df, "doc_id", "text", "lang", "source", "epoch")
    ) == Counter(expected)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark, []), (1, -1))
