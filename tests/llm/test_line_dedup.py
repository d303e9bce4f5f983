"""Tests for fuzzy line deduplication against a brute-force pairwise reference."""

import random
import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import cache
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import xxhash
from pyspark.sql.functions import col, lit

from barwright.llm.hamming import signed
from barwright.llm.line_dedup import (
    _prefixes_within_edit_distance,
    _letter_count_lower_bound,
    _piecewise_upper_bound,
    _verify_similar_pairs,
    deduplicate_lines,
    with_simhash,
)
from barwright.session import SORT_ROWS, TASK_ROWS, overridden
from tests.llm.support import (
    EDGE_CASE_ROWS,
    connected_components,
    documents,
    edit_distance,
    majority_bits,
    nulls_first,
    generate_text,
    make_near_duplicate,
)
from tests.support import assert_has_rows, make_df, plans_run, collect_tuples

NOTICE = generate_text("notice", 30)
REVERSED_NOTICE = " ".join(reversed(NOTICE.split()))
ROWS = [
    *(
        (
            n,
            f"{generate_text(n, 12)}\n{make_near_duplicate(NOTICE, n)}\n\n---\nAll rights reserved.",
        )
        for n in range(25)
    ),
    (30, f"{NOTICE}\nall RIGHTS,  reserved\r\n{REVERSED_NOTICE}\n"),
    (31, f"{NOTICE.split()[-1]} {NOTICE}"),
    (32, "twice\ntwice\nTwice!"),
    *((40 + i, "ha " * num_words) for i, num_words in enumerate([10, 12, 14, 40])),
    *EDGE_CASE_ROWS,
]


def normalised(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


@cache
def fingerprint(line):
    return majority_bits(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in set(line.split())]
    )


def are_similar(a, b):
    return 5 * edit_distance(a, b) <= max(len(a), len(b))


def are_linked(a, b):
    return 5 * abs(len(a) - len(b)) <= max(len(a), len(b)) and are_similar(a, b)


def expected_rows(rows=ROWS):
    lines_by_id = {
        doc_id: text.split("\n") if text else [] for doc_id, text, *_ in rows
    }
    components = connected_components(
        {normalised(line) for lines in lines_by_id.values() for line in lines} - {""},
        are_linked,
    )
    seen = set()
    removed = {doc_id: [] for doc_id in lines_by_id}
    for doc_id in sorted(lines_by_id, key=nulls_first):
        for line_no, line in enumerate(map(normalised, lines_by_id[doc_id])):
            if line in seen:
                removed[doc_id].append(line_no)
            seen |= components.get(line, set())
    for doc_id, text, *_ in rows:
        deduped_text = "\n".join(
            line
            for line_no, line in enumerate(lines_by_id[doc_id])
            if line_no not in removed[doc_id]
        )
        yield doc_id, text and deduped_text, len(lines_by_id[doc_id]), str(
            removed[doc_id]
        )


def test_keeps_first_occurrence_of_similar_lines_without_python_udfs(spark):
    docs_df = documents(spark, ROWS)
    with plans_run(spark) as plans:
        deduped_df = deduplicate_lines(docs_df)
        rows = collect_tuples(
            deduped_df, "doc_id", "text", "n_lines", col("removed_lines").cast("string")
        )
    assert deduped_df.columns == [*docs_df.columns, "n_lines", "removed_lines"]
    assert Counter(rows) == Counter(expected_rows())
    assert not re.search("EvalPython|InPandas|InArrow", "".join(plans))

    texts = {doc_id: text for doc_id, text, *_ in rows}
    assert REVERSED_NOTICE in texts[30]
    assert (texts[31], texts[32]) == ("", "twice")
    assert [bool(texts[doc_id]) for doc_id in range(40, 44)] == [
        True,
        False,
        False,
        True,
    ]


def test_removes_similar_lines_regardless_of_simhash_distance(spark):
    # The misspellings and random-letter lines are synthetic.
    rng = random.Random(0)
    pairs = [
        ("abcde", "abxde"),
        ("абвгдежзиклмнопрстуфхцчшщ", "абвгxежзиxлмноxрстуxхцчшx"),
    ]
    for num_words in (4, 8, 16, 24):
        text1, text2, text3 = (
            generate_text(f"{variant} {num_words}", num_words) for variant in range(3)
        )
        misspelt = "".join(
            rng.choice([letter] * 24 + ["", "x", letter * 2]) for letter in text2
        )
        pairs += [
            (text1, make_near_duplicate(text1, num_words, 1 + num_words // 10)),
            (text2, misspelt),
            (text3, text3[len(text3) // 6 :]),
        ]
    distant_pairs = [
        (a, b)
        for a, b in pairs
        if (fingerprint(a) ^ fingerprint(b)).bit_count() > 3 and are_similar(a, b)
    ]
    assert len(distant_pairs) >= 10

    lines = [line for pair in pairs for line in pair]
    lines += ["".join(rng.choices("ab", k=rng.randint(3, 31))) for _ in range(60)]
    rows = [(doc_id, line, "en", "a") for doc_id, line in enumerate(lines)]
    deduped_df = deduplicate_lines(documents(spark, rows))
    actual = collect_tuples(
        deduped_df, "doc_id", "text", "n_lines", col("removed_lines").cast("string")
    )
    assert Counter(actual) == Counter(expected_rows(rows))


def test_verification_matches_exact_edit_distance(spark):
    rng = random.Random(0)
    lines = list(
        {
            " ".join(rng.choices(["a", "ab", "abc", "b"], k=rng.randint(1, 7)))
            for _ in range(70)
        }
    )
    pairs = list(combinations(range(len(lines)), 2))
    lines_df = make_df(spark, "node bigint, line string", list(enumerate(lines)))
    expected = [(a, b) for a, b in pairs if are_similar(lines[a], lines[b])]
    assert_has_rows(
        _verify_similar_pairs(
            lines_df, 0.8, make_df(spark, "a bigint, b bigint", pairs)
        ),
        expected,
    )


def test_prefix_filter_prunes_only_dissimilar_lines(spark):
    # The corrupted lines are synthetic.
    line = generate_text("heads", 40)[:200]
    similar = [
        line,
        line[40:],
        line[:160],
        "#" * 40 + line[40:],
        "#" * 20 + line[:180],
        line[20:] + "é" * 20,
    ]
    unrelated = [generate_text(seed, 40)[:150] + line[150:] for seed in range(5)]
    pairs_df = make_df(
        spark,
        "one string, other string",
        [(line, other) for other in similar + unrelated + ["#" * 200]],
    )
    candidates = {
        other
        for _, other in collect_tuples(
            pairs_df.where(
                _prefixes_within_edit_distance(col("one"), col("other"), lit(40))
            )
        )
    }
    assert all(edit_distance(line, other) <= 40 for other in similar)
    assert candidates == {
        *similar,
        *(other for other in unrelated if edit_distance(line[:68], other[:68]) <= 40),
    }


def test_edit_distance_is_within_letter_count_and_piecewise_bounds(spark):
    # The corrupted lines are synthetic.
    rng = random.Random(0)
    pairs = [("", ""), ("", "abc"), ("abc", ""), ("ha " * 60, "ho " * 50)]
    for alphabet in ["ab", "aé😀 ", "abcdefghijklmnop "] * 30:
        line, keep_weight = "".join(
            rng.choices(alphabet, k=rng.randint(1, 200))
        ), rng.choice([3, 20, 100])
        corrupted = "".join(
            rng.choice([letter] * keep_weight + ["", "x", letter * 2])
            for letter in line
        )
        offset = rng.randrange(len(line))
        pairs += [(line, corrupted), (corrupted[offset:] + corrupted[:offset], line)]
    pairs_df = make_df(spark, "one string, other string", pairs)
    left = col("one")
    right = col("other")
    bounds = _letter_count_lower_bound(left, right), *(
        _piecewise_upper_bound(left, right, lit(limit)) for limit in (3, 40)
    )
    for a, b, lower_bound, *upper_bounds in collect_tuples(
        pairs_df, left, right, *bounds
    ):
        assert lower_bound <= edit_distance(a, b) <= min(upper_bounds)


def test_verifies_long_lines_without_full_edit_distance_matrix(spark):
    words = generate_text("very long", 15_000).split()
    shortened = [word for i, word in enumerate(words) if i % 10]
    lines = [
        " ".join(tokens)
        for tokens in (words, shortened, ["ha"] * 50_000, ["no"] * 50_000)
    ]
    lines_df = make_df(spark, "node bigint, line string", list(enumerate(lines)))
    pairs_df = make_df(spark, "a bigint, b bigint", [(0, 1), (2, 3)])
    start_time = time.monotonic()
    assert_has_rows(_verify_similar_pairs(lines_df, 0.8, pairs_df), [(0, 1)])
    assert time.monotonic() - start_time < 30


def test_deduplication_cleans_up_shuffle_files(spark):
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    deduped_df = deduplicate_lines(documents(spark, ROWS[:2]))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files
    assert sorted(collect_tuples(deduped_df, "doc_id", "text")) == [
        row[:2] for row in expected_rows(ROWS[:2])
    ]


def test_no_shuffle_exceeds_corpus_size_despite_many_seeds_and_pairs(spark):
    lines = [generate_text(i, 40) for i in range(900)]
    lines += [
        f"{generate_text(f'quoting {i}', 40)[:200]} {NOTICE[:100]}" for i in range(50)
    ]
    duplicates = [make_near_duplicate(line, i, 3) for i, line in enumerate(lines[::10])]
    docs_df = documents(
        spark,
        [(doc_id, line, "en", "a") for doc_id, line in enumerate(lines + duplicates)],
    )
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    file_sizes = {}
    with overridden(
        spark, {SORT_ROWS.name: 500, TASK_ROWS.name: 300}
    ), ThreadPoolExecutor(1) as pool:
        future = pool.submit(deduplicate_lines, docs_df)
        while not future.done():
            for file in list_shuffle_files() - initial_files:
                with suppress(FileNotFoundError):
                    file_sizes[file.name] = file.stat().st_size
            time.sleep(0.02)

    shuffle_sizes = Counter()
    for name, size in file_sizes.items():
        shuffle_sizes[name.split("_")[1]] += size
    assert max(shuffle_sizes.values()) <= sum(map(len, lines + duplicates))
    assert_has_rows(
        future.result().select("doc_id", "text"),
        list(enumerate(lines + [""] * len(duplicates))),
    )


def test_packed_counters_compute_majority_bits_for_any_hash_count(spark):
    rng = random.Random(0)
    hash_lists = [
        [rng.getrandbits(64) for _ in range(size)]
        for size in (0, 1, 2, 7, 8, 255, 256, 65_536)
    ]
    hash_lists += [[2**64 - 1 - i for i in range(size)] for size in (7, 256)]
    table = pa.table(
        {
            "number": range(len(hash_lists)),
            "hashes": [list(map(signed, hashes * 2)) for hashes in hash_lists],
        }
    )
    actual = dict(collect_tuples(with_simhash(spark.createDataFrame(table))))
    assert actual == {
        i: signed(majority_bits(hashes))
        for i, hashes in enumerate(hash_lists)
        if hashes
    }
