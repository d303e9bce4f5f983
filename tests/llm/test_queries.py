"""Tests for the built-in reports and the corpus pipeline on sample and empty tables."""

import re
from base64 import b32encode
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha1, sha256
from zlib import crc32

import pytest

import corpus_pipeline
from barwright.llm import queries
from barwright.llm.__main__ import main
from barwright.queries import get_equivalent_sql
from tests.llm.support import DOCUMENTS_SCHEMA, connected_components
from tests.llm.test_personal_data import RULES, expected_spans
from tests.support import (
    assert_same_tables,
    plans_run,
    read_records,
    run_duckdb,
    write_table,
)

QUERIES = [corpus_pipeline.run, *queries.REPORTS]
SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


@pytest.fixture(scope="module")
def outcomes(spark, sample_dir, tmp_path_factory):
    """Map each query to a future of (sample result, executed plans for the sample, empty-input result)."""
    empty_dir = tmp_path_factory.mktemp("no-documents")
    for table, schema in SCHEMAS.items():
        write_table(empty_dir / f"{table}.parquet", schema, [])

    def run_query(query):
        session = spark.newSession()
        with plans_run(session) as plans:
            sample_result = query(session, sample_dir).toArrow()
        return sample_result, plans, query(session, str(empty_dir)).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(run_query, query) for query in QUERIES}


@pytest.fixture(scope="module")
def by_id(outcomes):
    return lambda query: {
        next(iter(row.values())): row for row in outcomes[query].result()[0].to_pylist()
    }


@pytest.fixture(scope="module")
def docs(sample_dir):
    return {row["doc_id"]: row for row in read_records(sample_dir, "documents")}


@pytest.mark.parametrize("query", QUERIES)
def test_plans_avoid_unscalable_operators_and_empty_input_preserves_schema(
    outcomes, query
):
    sample_result, plans, empty_result = outcomes[query].result()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    assert len(empty_result) == 0
    assert (empty_result.schema.names, empty_result.schema.types) == (
        sample_result.schema.names,
        sample_result.schema.types,
    )


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if get_equivalent_sql(query)]
)
def test_rows_match_sql(outcomes, sample_dir, query):
    assert_same_tables(
        outcomes[query].result()[0], run_duckdb(get_equivalent_sql(query), sample_dir)
    )


def test_personal_data_spans_match_reference_patterns(by_id, docs):
    results = by_id(queries.personal_data_spans)
    for doc_id, doc in docs.items():
        spans = expected_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = {f"n_{kind}": sum(span[0] == kind for span in spans) for kind in RULES}
        digest = sha256(serialized_spans.encode()).hexdigest()
        assert results[doc_id] == {
            "doc_id": doc_id,
            **counts,
            "base_sha256": digest,
            "spans": serialized_spans,
        }


def test_line_deduplication_removes_duplicates_and_retains_most_distinct_lines(
    by_id, docs
):
    def count_lines(rows):
        return Counter(
            line
            for row in rows.values()
            for line in row["text"].split("\n")
            if re.search(r"[^\W_]", line)
        )

    before = count_lines(docs)
    after = count_lines(by_id(queries.deduplicated_lines))
    assert max(after.values()) == 1
    assert set(after) < set(before)
    assert len(after) > 0.9 * len(before)


def test_near_duplicate_components_match_pairwise_fingerprint_comparison(by_id, docs):
    results = by_id(queries.near_duplicate_components)
    assert all(
        re.fullmatch("[0-9a-f]{16}", row["fingerprint"]) for row in results.values()
    )
    fingerprints = {doc_id: int(results[doc_id]["fingerprint"], 16) for doc_id in docs}
    components = connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    assert all(
        results[doc_id]["component_id"] == min(component)
        for doc_id, component in components.items()
    )


def test_archived_payload_size_and_digest_match_source_pages(by_id, sample_dir):
    results = by_id(queries.archived_pages)
    for page in read_records(sample_dir, "pages"):
        payload = page["html"].encode()
        row = results[page["page_id"]]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"].encode() == b32encode(sha1(payload).digest())


def test_cli_reports_original_payload_size_and_digest_for_revisit_records(
    spark, tmp_path
):
    write_table(
        tmp_path / "pages.parquet",
        SCHEMAS["pages"],
        [(2, "u", "é"), (1, "v", "é"), (3, "w", ""), (4, "x")],
    )
    digests = [
        b32encode(sha1(payload.encode()).digest()).decode() for payload in ("é", "")
    ]
    main(["archived_pages", str(tmp_path), str(tmp_path / "report")])
    assert sorted(
        map(tuple, spark.read.parquet(str(tmp_path / "report")).collect())
    ) == [
        *[(1, 2, digests[0], "response", None), (2, 2, digests[0], "revisit", 1)],
        *[(3, 0, digests[1], "response", None), (4, 0, digests[1], "revisit", 3)],
    ]


def test_language_prediction_accuracy_on_held_out_documents(by_id, docs):
    held_out = {
        doc_id: row
        for doc_id, row in by_id(queries.predicted_languages).items()
        if row["held_out"]
    }
    assert set(held_out) == {
        doc_id for doc_id in docs if crc32(str(doc_id).encode()) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == docs[doc_id]["lang"] for doc_id, row in held_out.items()
    ) >= 0.98 * len(held_out)


def test_toxicity_f1_score_on_held_out_documents(by_id, sample_dir):
    results = by_id(queries.toxicity_scores)
    labels = [
        label
        for label in read_records(sample_dir, "labels")
        if results[label["doc_id"]]["held_out"]
    ]
    confusion = Counter(
        (label["toxic"], results[label["doc_id"]]["predicted"]) for label in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.9
    )


def test_shard_sizes_are_balanced(by_id, docs):
    results = by_id(queries.shard_assignment)
    shard_sizes = Counter()
    for doc_id, doc in docs.items():
        row, text = results[doc_id], doc["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text) + 1,
            crc32(text),
            "bytes",
        )
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(8))
    assert max(shard_sizes.values()) < 1.05 * shard_sizes.total() / 8


def test_source_mix_upsamples_word_count_by_50_percent(by_id, docs):
    results = by_id(queries.source_mix)
    word_counts = {
        doc_id: len(doc["text"].encode().split()) for doc_id, doc in docs.items()
    }
    assert all(
        results[doc_id]["taken"] in (0, count, 2 * count)
        for doc_id, count in word_counts.items()
    )
    assert sum(row["taken"] for row in results.values()) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.02
    )


def test_pipeline_applies_all_stages(outcomes, by_id, docs):
    rows = outcomes[corpus_pipeline.run].result()[0].to_pylist()
    doc_counts = Counter(row["doc_id"] for row in rows)
    toxicity = by_id(queries.toxicity_scores)
    overlap = by_id(queries.benchmark_overlap)
    assert not any(
        toxicity[doc_id]["predicted"] or overlap[doc_id]["contaminated"]
        for doc_id in doc_counts
    )
    assert (
        len({docs[doc_id]["text"] for doc_id in doc_counts})
        == len(doc_counts)
        > len(docs) / 2
    )
    assert set(doc_counts.values()) == {1, 2}
    assert len({(row.pop("shard"), row.pop("slot")) for row in rows}) == len(rows)
    assert all(row == docs[row["doc_id"]] for row in rows)
