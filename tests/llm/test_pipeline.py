"""Tests for each pipeline stage, with known positives among clean and edge-case rows. All texts are synthetic."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import write_table

# A synthetic insult and a misspelling of it.
INSULT, MISSPELT = "grumfoodle", "grumfoodel"
QUESTION = generate_text("question", 30)
ORIGINAL = generate_text("original", 3000)

CLEAN = [
    (doc_id, generate_text(doc_id, 60), "en", "abc"[doc_id % 3])
    for doc_id in range(120)
]
ABUSIVE = [
    (
        doc_id,
        f"{generate_text(doc_id, 40)} {INSULT} {generate_text(-doc_id, 20)}",
        "en",
        "a",
    )
    for doc_id in range(200, 240)
]
UNLABELLED_ABUSE = [
    (300, f"{generate_text(300, 60)} {INSULT.upper()}!", "en", "b"),
    (301, f"{MISSPELT} {generate_text(301, 60)}"),
]
DUPLICATES = [
    (400, ORIGINAL, "en", "a"),
    (401, ORIGINAL, "en", "b"),
    (402, ORIGINAL.upper()),
    (403, f"{ORIGINAL} more"),
]
CONTAMINATED = [
    (500, f"{generate_text(500, 50)} {QUESTION} {generate_text(-500, 50)}"),
    (501, ", ".join(QUESTION.upper().split()[5:15])),
]
BELOW_CONTAMINATION_THRESHOLD = [(502, " ".join(QUESTION.split()[:9]), "en", "c")]
ROWS = [
    *CLEAN,
    *ABUSIVE,
    *UNLABELLED_ABUSE,
    *DUPLICATES,
    *CONTAMINATED,
    *BELOW_CONTAMINATION_THRESHOLD,
    *EDGE_CASE_ROWS,
]

# Column names that the stages use internally.
INTERNAL_COLUMNS = "score matches toxic stays spans item_ids draw weight target epochs epoch position shard slot".split()
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("planted")
    docs_df = documents(spark, ROWS).withColumns(
        dict.fromkeys(INTERNAL_COLUMNS, lit("own"))
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    labels = [
        *((row[0], 0) for row in CLEAN),
        *((row[0], 1) for row in ABUSIVE),
        (None, 1),
        (9001, None),
        (0, 0),
    ]
    write_table(folder / "labels.parquet", "doc_id bigint, toxic int", labels)
    benchmark_items = [(1, QUESTION), (None, QUESTION), (2, None), (3, ""), (4, "?!")]
    write_table(
        folder / "benchmark.parquet", "item_id bigint, text string", benchmark_items
    )
    return folder


@pytest.fixture(scope="module")
def stages(spark, folder):
    """Run the pipeline and map each stage name to its input and its output as read back from Parquet."""
    docs_df = spark.read.parquet(str(folder / "documents.parquet"))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(folder)).write.parquet(str(folder / name))
        results[name] = docs_df, spark.read.parquet(str(folder / name))
        docs_df = results[name][1]
    return results


def dropped_ids(input_df, output_df):
    """Return the IDs of the rows a filter dropped, asserting that the remaining rows are unchanged."""
    input_counts = Counter(input_df.collect())
    output_counts = Counter(output_df.collect())
    assert output_counts <= input_counts
    return sorted(row.doc_id for row in (input_counts - output_counts).elements())


@pytest.mark.parametrize("name", STAGE_NAMES[:-1])
def test_all_stages_except_last_preserve_schema(stages, name):
    input_df, output_df = stages[name]
    assert output_df.dtypes == input_df.dtypes


def test_toxicity_drops_only_abuse_including_unlabelled_and_misspelt(stages):
    assert dropped_ids(*stages["toxicity"]) == [
        row[0] for row in [*ABUSIVE, *UNLABELLED_ABUSE]
    ]


def test_deduplicates_similar_texts_blank_texts_and_identical_rows(stages):
    assert dropped_ids(*stages["near_dedup"]) == [401, 402, 403, 9002, 9003, 9005]


def test_decontamination_drops_ten_word_overlap_but_not_nine(stages):
    assert dropped_ids(*stages["decontamination"]) == [500, 501]


def test_mixing_samples_rows_unchanged_and_at_most_twice(stages):
    input_counts, output_counts = (Counter(df.collect()) for df in stages["mixing"])
    assert set(output_counts) <= set(input_counts)
    assert set(output_counts.values()) == {1, 2}


def test_sharding_assigns_unique_slots_and_colocates_duplicates(stages):
    input_df, output_df = stages["sharding"]
    assert Counter(output_df.drop("shard", "slot").collect()) == Counter(
        input_df.drop("shard", "slot").collect()
    )
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for text, shard, slot in output_df.select("text", "shard", "slot").collect():
        slots_by_shard[shard].append(slot)
        shards_by_text[text].add(shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stage_returns_empty_output_for_empty_input(spark, folder, stages, name, stage):
    input_df, output_df = stages[name]
    empty_df = stage(spark, input_df.limit(0), str(folder))
    assert (empty_df.dtypes, empty_df.collect()) == (output_df.dtypes, [])
