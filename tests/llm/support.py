"""Synthetic document builders and reference implementations for the text operator tests."""

import random

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "found",
    "count",
    "size",
    "first",
    "number",
    "fingerprint",
    "copies",
    "_salt",
    "a.b",
]


def generate_text(
    seed,
    num_words,
    syllables=(
        "ka",
        "lo",
        "mi",
        "ner",
        "pu",
        "sta",
        "the",
        "vor",
        "wi",
        "zen",
        "bra",
        "dul",
    ),
):
    """Generate a reproducible text of synthetic words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_near_duplicate(text, seed, num_changes=1):
    """Return a near-duplicate of ``text`` with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \t\n", None, "a"),
    (None, "A document without an id", "en", None),
    (-9004, "Ünïcode 😀 İ and more", "en", "é"),
    *[(9005, "This very row is in the table twice", "en", "a")] * 2,
    (9006, generate_text("long", 70_000), None, "b"),
    (9007, "x" * 300_000, None, "b"),
]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text, lang, source) tuples, adding columns with conflicting names."""
    return (
        make_df(spark, DOCUMENTS_SCHEMA, list(rows))
        .coalesce(num_partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit(7)))
    )


def nulls_first(doc_id):
    """Return a sort key that orders null IDs first."""
    return doc_id is not None, doc_id or 0


def connected_components(nodes, has_edge):
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return {node: component for component in components for node in component}


def majority_bits(hashes):
    """Return a mask of the bits set in more than half of the unsigned hashes."""
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def edit_distance(left, right):
    """Compute the Levenshtein distance by evaluating the full dynamic programming matrix."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
