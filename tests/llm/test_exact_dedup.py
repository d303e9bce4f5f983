"""Tests for streaming exact deduplication across batches, restarts and hash collisions."""

from collections import Counter

from pyspark.sql.functions import length

from barwright.llm.exact_dedup import ExactDeduplicator, read_document_stream
from barwright.session import overridden
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS
from tests.support import remove_last_commit, collect_tuples, write_table


def deliver_batch(spark, base_dir, batch_id, rows, **options):
    write_table(
        base_dir / "in [new]" / f"{batch_id} a+b.parquet",
        f"{DOCUMENTS_SCHEMA}, digest int, locator int",
        rows,
    )
    job = ExactDeduplicator(spark, base_dir / "job", **options)
    with overridden(spark, {"spark.sql.shuffle.partitions": 2}):
        job.catch_up(read_document_stream(spark, base_dir / "in [new]"))
    return job


def test_deduplicates_across_batches_and_replay_is_idempotent(spark, tmp_path):
    deliver_batch(
        spark, tmp_path, 1, [(5, "same"), (1, "Same"), (2, "same "), *EDGE_CASE_ROWS]
    )
    remove_last_commit(tmp_path / "job")
    job = deliver_batch(
        spark, tmp_path, 2, [(3, "same"), (8, "same"), (4, EDGE_CASE_ROWS[3][1])]
    )

    results = Counter(
        collect_tuples(
            job.result().filter("group_size > 1"),
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
        )
    )
    assert results == Counter(
        [
            *[(3, 8, 3, False), (5, 8, 3, False), (8, 8, 3, True)],
            *[(None, 4, 2, False), (4, 4, 2, True)],
            *[(9001, 9002, 2, False), (9002, 9002, 2, True)],
            *[(9005, 9005, 2, False), (9005, 9005, 2, True)],
        ]
    )
    assert (
        collect_tuples(job.decisions().filter("doc_id IN (3, 5, 8)"), "first_id")
        == [(5,)] * 3
    )
    expected_texts = {
        "same",
        "Same",
        "same ",
        *(text or "" for _, text, *_ in EDGE_CASE_ROWS),
    }
    assert sorted(
        text for [text] in collect_tuples(job.kept_documents(), "text")
    ) == sorted(expected_texts)
    assert list((tmp_path / "job" / "checkpoint" / "state").rglob("*.changelog"))


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    def hash_by_length(text):
        return length(text).cast("string").cast("binary")

    deliver_batch(
        spark, tmp_path, 1, [(1, "aa"), (2, "bb"), (3, "bb")], digest=hash_by_length
    )
    job = deliver_batch(
        spark, tmp_path, 2, [(0, "bb"), (5, "aa"), (6, "cc")], digest=hash_by_length
    )
    assert dict(collect_tuples(job.decisions(), "doc_id", "first_id")) == {
        1: 1,
        5: 1,
        0: 2,
        2: 2,
        3: 2,
        6: 6,
    }
    assert dict(collect_tuples(job.result(), "doc_id", "keep_id")) == {
        1: 5,
        5: 5,
        0: 3,
        2: 3,
        3: 3,
        6: 6,
    }
