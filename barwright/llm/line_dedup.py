"""Corpus-wide deduplication of exact and near-duplicate lines. Uses DataFrame functions only.

Lines are normalised to their lower-cased words. Two lines form a candidate pair if their SimHashes are close, or if
they share a seed (a short substring) at offsets that can be aligned within the allowed edit distance. Seeds catch pairs
that SimHash misses: changing one word flips many fingerprint bits, but leaves the surrounding substrings intact.
Candidates are verified by edit distance, and only the first occurrence in each connected component is kept.

Seeds and line pairs are many times larger than the corpus, so they are shuffled in batches. Intermediate results are
materialised as compressed Parquet tables, which are deleted at the end of the run or earlier.
"""

import math
import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    encode,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    instr,
    least,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from barwright.functions.columns import alias_columns, sum_of
from barwright.llm.corpus import (
    join_by_computed_key,
    row_key,
    text_or_empty,
    unpack_rows,
)
from barwright.llm.hamming import (
    FINGERPRINT_BITS,
    HammingSearch,
    pigeonhole_masks,
    signed,
)
from barwright.operators.components import component_roots
from barwright.operators.joins import LookupTable, lookup_join, skew_join
from barwright.operators.skew import HotKeys
from barwright.session import (
    SORT_ROWS,
    TASK_ROWS,
    overridden,
    get_shared_dir,
    checkpoint_to_parquet,
)
from barwright.sources.folders import Location

_WORD_PATTERN = r"[\p{IsAlphabetic}\p{N}]+"
_NARROW_BITS, _WIDE_BITS = 4, 32
# Maximum number of hashes a narrow counter can count without overflowing into the sign bit.
_HASHES_PER_CHUNK = 2 ** (_NARROW_BITS - 1) - 1
# Prevents floating-point error from flooring a product such as 0.2 * 5 to 0.
_ROUNDING_TOLERANCE = 1e-9
# Character runs per seed, keyed by the length of a pair's longer line. Long lines share single runs by chance.
_RUNS_PER_SEED = {
    range(1, 6): 1,
    range(6, 16): 1,
    range(16, 32): 1,
    range(32, 64): 2,
    range(64, 128): 3,
    range(128, 2**31): 4,
}
_MAX_RUN_LENGTH = 4
_SEEDS_PER_LINE = 48
_UTF32_BYTES = 4
# Seeds are shuffled in batches, each sized for at least half this many tasks. Batching does not affect the result.
_TASKS_PER_TURN, _MOST_TURNS = 12, 6
# Approximate size of the lines in one verification batch, as a fraction of the size of all lines.
_BATCH_FRACTION = 0.4
# Approximate per-line size overhead of the id columns, in characters.
_ID_WEIGHT = 16
# Pairs up to this length are prefiltered on their prefixes before being split into words.
_SHORT_LINE_LENGTH = 1024
# Most near duplicates need a fraction of the allowed edits, so a cheaper band this many times narrower is tried first.
_NARROWING = 6
# Unrelated texts exceed the allowed edits within a prefix of about this many characters per edit, plus a margin.
_HEAD_PER_EDIT, _HEAD_MARGIN = 1.5, 8
# Near duplicates are compared segment by segment, split at anchors: common substrings of this length.
_ANCHOR_LENGTH = 12
_SHORTEST_PIECE, _MOST_PIECES = 16, 512
# Anchor search window, as a multiple of the distance from the last anchor. A wider one would find chance matches.
_REACH = 4
# A gap of more than this many segments without an anchor is probably new text, so it is costed as a full replacement.
_MAX_GAP = 6
# Letter counts are compared only for the letters that occur in a prefix of this length in either text.
_COUNTED_PREFIX_LENGTH = 32
# Every step is materialised, so its shuffle files can be deleted without waiting for garbage collection.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def deduplicate_lines(
    docs: DataFrame, max_bits: int = 3, min_similarity: float = 0.8
) -> DataFrame:
    """Return every row with duplicate lines removed from ``text``, adding ``n_lines`` and ``removed_lines``.

    Texts are split on line feeds. Two lines are linked if their normalised texts have an edit similarity
    (1 - distance / longer length) of at least ``min_similarity``. Each connected component keeps the line with the
    smallest ``doc_id`` (nulls first) and line number.

    A link is guaranteed to be found if both lines have under 32 characters, or if the SimHashes of their word sets
    differ in at most ``max_bits`` bits. Other lines must share a seed (8 to 16 characters at the default
    similarity), so a pair can be missed if its edits are so dense that few such substrings remain intact.

    ``n_lines`` is the original line count, and ``removed_lines`` lists the zero-based numbers of the removed lines.
    Lines without letters or digits are always kept. Null and empty texts have no lines and are returned unchanged.
    Rows that are equal in all columns are treated as one document and produce identical output.
    """
    spark = docs.sparkSession
    with overridden(spark, _LOW_DISK_USAGE_CONF), Location(
        spark, get_shared_dir(spark)
    ).working_folder() as folder:
        occurrences = _extract_normalized_lines(docs)
        distinct_lines = occurrences.groupBy("line").agg(
            F.min(struct("key", "number")).alias("first")
        )
        lines_with_ids = distinct_lines.withColumns(
            {"length": F.length("line"), "node": monotonically_increasing_id()}
        )
        lines = _materialize(folder, lines_with_ids)

        blocking_keys = _find_candidate_blocks(folder, lines, max_bits).unionByName(
            _find_shared_seeds(folder, lines, min_similarity)
        )
        roots = _find_component_roots(folder, lines, min_similarity, blocking_keys)

        components = lines.join(roots, "node", "left").groupBy(coalesce("root", "node"))
        first_occurrences = components.agg(F.min("first").alias("first")).select(
            "first.*"
        )
        return _remove_lines(
            docs,
            occurrences.select("key", "number").join(
                first_occurrences, ["key", "number"], "left_anti"
            ),
        )


def with_simhash(rows: DataFrame) -> DataFrame:
    """Replace the ``hashes`` array with a ``fingerprint`` of the bits set in over half of its distinct longs.

    Duplicate rows are merged, and rows without hashes are dropped. Several counters are packed into each long, so one
    addition counts many bit positions: chunks of hashes are counted in narrow counters, and these partial counts are
    then summed in wide ones. Unlike a fold over the array, all of this supports code generation.
    """
    key_columns = rows.drop("hashes").columns
    chunk_starts = explode_outer(
        sequence(lit(1), greatest(size("hashes"), lit(1)), lit(_HASHES_PER_CHUNK))
    )
    exploded = rows.withColumn("hashes", array_distinct("hashes")).withColumn(
        "start", chunk_starts
    )
    chunks = exploded.select(
        *key_columns, F.slice("hashes", col("start"), _HASHES_PER_CHUNK).alias("chunk")
    )

    hash_columns = {
        f"hash_{index}": coalesce(get("chunk", index), lit(0))
        for index in range(_HASHES_PER_CHUNK)
    }
    narrow_counters = {
        f"tally_{bit}": sum_of(
            shiftright(name, bit).bitwiseAND(_counter_lsb_mask(_NARROW_BITS))
            for name in hash_columns
        )
        for bit in range(_NARROW_BITS)
    }
    wide_counters = {
        f"counters_{bit}": F.sum(
            shiftright(
                f"tally_{bit % _NARROW_BITS}", bit - bit % _NARROW_BITS
            ).bitwiseAND(_HASHES_PER_CHUNK * _counter_lsb_mask(_WIDE_BITS))
        )
        for bit in range(_WIDE_BITS)
    }
    partial_counts = chunks.withColumns(hash_columns).withColumns(narrow_counters)
    bit_counts = partial_counts.groupBy(*key_columns).agg(
        F.sum(size("chunk")).alias("votes"), *alias_columns(wide_counters)
    )

    # Bias each counter so that its highest bit below the sign bit is set exactly when the count is a majority.
    top_bit = _WIDE_BITS - 2
    bias = (2**top_bit - 1 - shiftright("votes", 1)) * _counter_lsb_mask(_WIDE_BITS)
    majority_flags = (
        shiftright(col(name) + col("head_start"), top_bit).bitwiseAND(
            _counter_lsb_mask(_WIDE_BITS)
        )
        for name in wide_counters
    )
    fingerprint = sum_of(
        shiftleft(flags, bit) for bit, flags in enumerate(majority_flags)
    ).alias("fingerprint")
    return (
        bit_counts.filter("votes > 0")
        .withColumn("head_start", bias)
        .select(*key_columns, fingerprint)
    )


def _counter_lsb_mask(width: int) -> int:
    """Return a mask of the least significant bit of each ``width``-bit counter packed into a long."""
    return sum(1 << shift for shift in range(0, FINGERPRINT_BITS, width))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _materialize(folder: Location, rows: DataFrame) -> DataFrame:
    return checkpoint_to_parquet(rows, (folder / uuid.uuid4().hex).path)


def _split_into_batches(blocking_keys: DataFrame) -> list[DataFrame]:
    """Split seeds or blocks into batches, keeping rows with the same fingerprint in the same batch."""
    num_batches = min(
        _MOST_TURNS,
        1
        + blocking_keys.count()
        // (_TASKS_PER_TURN * SORT_ROWS.of(blocking_keys.sparkSession)),
    )
    return [
        blocking_keys.filter(pmod("fingerprint", lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    ]


def _extract_normalized_lines(docs: DataFrame) -> DataFrame:
    """Return each normalised ``line`` that contains words, with its document ``key`` and line ``number``."""
    keyed_docs = docs.select(
        row_key(docs).alias("key"), _split_lines(lower("text")).alias("lines")
    )
    lines = keyed_docs.select(
        "key", posexplode_outer("lines").alias("number", "line")
    ).filter(col("line").rlike(_WORD_PATTERN))
    return lines.withColumn(
        "line", array_join(regexp_extract_all("line", lit(_WORD_PATTERN), 0), " ")
    )


def _allowed_edits(min_similarity: float, longer_length: Column) -> Column:
    return floor(longer_length * (1 - min_similarity) + _ROUNDING_TOLERANCE).cast("int")


def _can_align(min_similarity: float, a: Column, b: Column) -> Column:
    """Check that the allowed edits cover two distinct lines' length differences before and after their ``start``."""
    shift = a["start"] - b["start"]
    min_edits = F.abs(shift) + F.abs(a["length"] - b["length"] - shift)
    return (a["node"] != b["node"]) & (
        min_edits <= _allowed_edits(min_similarity, greatest(a["length"], b["length"]))
    )


def _find_candidate_blocks(
    folder: Location, lines: DataFrame, max_bits: int
) -> DataFrame:
    """Return the pigeonhole blocks, each hashed to a ``fingerprint``, of lines that may have a close SimHash match."""
    hashes = transform(split("line", " "), lambda word: xxhash64(word)).alias("hashes")
    with folder.working_folder() as temp_folder:
        line_fingerprints = _materialize(
            temp_folder, with_simhash(lines.select("length", "node", hashes))
        )
        fingerprint_counts = _materialize(
            temp_folder, line_fingerprints.groupBy("fingerprint").count()
        )
        masks = pigeonhole_masks(max_bits, fingerprint_counts.count())
        candidates = (
            HammingSearch(masks, max_bits)
            .screen(fingerprint_counts)
            .union(fingerprint_counts.filter("count > 1").select("fingerprint"))
        )
        block_hashes = [
            F.hash(lit(mask), col("fingerprint").bitwiseAND(mask))
            for mask in map(signed, masks)
        ]
        candidate_blocks = skew_join(
            line_fingerprints,
            _materialize(temp_folder, candidates.distinct()),
            ["fingerprint"],
        ).select(
            explode(array(*block_hashes)).alias("fingerprint"),
            "length",
            lit(0).alias("start"),
            "node",
        )
        return _materialize(folder, candidate_blocks)


def _seed_widths(length: Column, min_similarity: float) -> Column:
    """Return the seed widths for a line's own length and for any longer lines it could match."""

    def max_edits(longer_length: int) -> int:
        return int(longer_length * (1 - min_similarity) + _ROUNDING_TOLERANCE)

    widths = []
    for lengths, num_runs in _RUNS_PER_SEED.items():
        # Pigeonhole principle: k edits leave at least one of k + 1 segments intact.
        run_length = min(
            _MAX_RUN_LENGTH,
            *(
                longer_length // (max_edits(longer_length) + 1)
                for longer_length in lengths[: lengths.start + _MAX_RUN_LENGTH]
            ),
        )
        widths.append(
            when(
                length.between(lengths[0] - max_edits(lengths[0]), lengths[-1]),
                run_length * num_runs,
            )
        )
    return array_distinct(array_compact(array(*widths)))


def _extract_seeds(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Split each line into windows and return the ``start`` and ``fingerprint`` of each window's minimum-hash seed.

    Selecting by hash means two lines tend to pick the same seeds even if an edit has shifted the offsets. Short lines
    keep all their seeds. Fingerprints are only 32 bits: a hash collision can add a candidate but never loses one.
    """
    length, width = col("length"), col("width")

    def hash_ngrams(encoded_line: Column) -> Column:
        return transform(
            sequence(lit(1), (length - width) * _UTF32_BYTES + 1, lit(_UTF32_BYTES)),
            lambda offset: xxhash64(
                substring(encoded_line, offset, width * _UTF32_BYTES)
            ),
        )

    sized_lines = lines.withColumn("length", F.length("line"))
    sized_lines = sized_lines.withColumn(
        "width", explode_outer(_seed_widths(length, min_similarity))
    ).filter(length >= width)
    # A fixed-width encoding lets substring seek to an offset without scanning the preceding characters.
    hashed_lines = sized_lines.select(
        "length", "node", _let(encode("line", "UTF-32"), hash_ngrams).alias("hashes")
    )
    window_size = ceil(size("hashes") / _SEEDS_PER_LINE).cast("int")
    windows = hashed_lines.withColumn(
        "offset", explode_outer(sequence(lit(0), size("hashes") - 1, window_size))
    )
    seeds = windows.withColumn(
        "stretch", F.slice("hashes", col("offset") + 1, window_size)
    )
    seeds = seeds.withColumn("fingerprint", coalesce(array_min("stretch"), lit(0)))
    start = col("offset") + array_position("stretch", col("fingerprint")) - 1
    return seeds.select(
        F.hash("fingerprint").alias("fingerprint"),
        "length",
        start.cast("int").alias("start"),
        "node",
    )


def _find_shared_seeds(
    folder: Location, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the seeds that also occur in another line at a compatible offset.

    Hot keys pass through unfiltered, since the downstream search can split them.
    """
    with folder.working_folder() as temp_folder:
        seeds = _materialize(temp_folder, _extract_seeds(lines, min_similarity))
        hot_keys = HotKeys.of(seeds, ["fingerprint"])
        a, b = (struct(*(f"{side}.{name}" for name in seeds.columns)) for side in "ab")
        join_condition = (col("a.fingerprint") == col("b.fingerprint")) & _can_align(
            min_similarity, a, b
        )
        # Non-nullable columns avoid per-side null filters, so both sides of the self-join reuse the same shuffle.
        non_null_columns = {name: coalesce(name, lit(0)) for name in seeds.columns}

        shared_batches = (
            [_materialize(folder, seeds.filter(hot_keys.parts() > 1))]
            if hot_keys.total_parts
            else []
        )
        for batch in _split_into_batches(seeds):
            unskewed_seeds = batch.filter(hot_keys.parts() == 1).withColumns(
                non_null_columns
            )
            shared_batches.append(
                _materialize(
                    folder,
                    unskewed_seeds.alias("a").join(
                        unskewed_seeds.alias("b").hint("merge"),
                        join_condition,
                        "left_semi",
                    ),
                )
            )
        return reduce(DataFrame.union, shared_batches)


def _find_component_roots(
    folder: Location, lines: DataFrame, min_similarity: float, blocking_keys: DataFrame
) -> DataFrame:
    """Map each linked ``node`` to its connected component's ``root``, using blocks and seeds as blocking keys.

    The first pass verifies neighbouring candidates, which connects large clusters of near duplicates. The second pass
    verifies the remaining candidate pairs, skipping those already in the same component.
    """
    search = HammingSearch([2**FINGERPRINT_BITS - 1], 0)
    neighbour_pairs = _materialize(
        folder, _find_candidate_pairs(min_similarity, search.neighbours(blocking_keys))
    )
    roots = component_roots(_links(folder, lines, min_similarity, neighbour_pairs))

    root_lookup = LookupTable(roots, "node")
    pair_batches = []
    for batch in _split_into_batches(blocking_keys):
        with folder.working_folder() as temp_folder:
            keys_with_roots = root_lookup.join(batch, "left").withColumn(
                "root", coalesce("root", "node")
            )
            pair_batches.append(
                _materialize(
                    folder,
                    _find_candidate_pairs(
                        min_similarity,
                        search.strangers(
                            keys_with_roots, partial(_materialize, temp_folder)
                        ),
                    ),
                )
            )
    remaining_pairs = (
        reduce(DataFrame.union, pair_batches)
        .distinct()
        .join(neighbour_pairs.hint("merge"), neighbour_pairs.columns, "left_anti")
    )
    return component_roots(
        roots.union(
            _links(folder, lines, min_similarity, _materialize(folder, remaining_pairs))
        )
    )


def _find_candidate_pairs(min_similarity: float, key_matches: DataFrame) -> DataFrame:
    """Return nodes ``a`` and ``b`` that share a blocking key at compatible offsets, with the longer ``length``."""
    alignable_matches = key_matches.filter(
        _can_align(min_similarity, col("a"), col("b"))
    )
    node_columns = least("a.node", "b.node").alias("a"), greatest(
        "a.node", "b.node"
    ).alias("b")
    return alignable_matches.select(
        *node_columns, greatest("a.length", "b.length").alias("length")
    ).distinct()


def _links(
    folder: Location, lines: DataFrame, min_similarity: float, pairs: DataFrame
) -> DataFrame:
    """Return the ``pairs`` that meet the similarity threshold, verified in batches well below the corpus size."""
    pairs_size, corpus_size = (
        df.agg(F.sum(col("length") + _ID_WEIGHT)).first()[0] or 1
        for df in (pairs, lines)
    )
    num_batches = min(
        math.ceil(pairs_size / (corpus_size * _BATCH_FRACTION)),
        1 + pairs.count() // TASK_ROWS.of(folder.spark),
    )
    batch_id = pmod(xxhash64("a", "b"), lit(num_batches))
    nodes = pairs.select(explode(array("a", "b")).alias("node")).distinct()
    candidate_lines = lookup_join(
        lines.select("node", "line"), nodes, "node", "left_semi"
    )
    verified_batches = (
        _verify_similar_pairs(
            candidate_lines, min_similarity, pairs.filter(batch_id == index)
        )
        for index in range(num_batches)
    )
    return reduce(
        DataFrame.union, [_materialize(folder, batch) for batch in verified_batches]
    )


def _verify_similar_pairs(
    lines: DataFrame, min_similarity: float, pairs: DataFrame
) -> DataFrame:
    """Verify pairs exactly, computing the quadratic edit distance only when the linear-time bounds are inconclusive."""
    # Force a sort-merge join: compressed lines and pairs can look small enough to broadcast when they are far too large.
    for endpoint in ("a", "b"):
        pairs = pairs.join(
            lines.select("node", "line")
            .toDF(endpoint, f"line_{endpoint}")
            .hint("merge"),
            endpoint,
        )
    longer_length = greatest(F.length("line_a"), F.length("line_b"))
    pairs = _with_pushdown_barrier(pairs, "length", longer_length).withColumn(
        "allowed", _allowed_edits(min_similarity, col("length"))
    )
    has_same_prefix = col("line_a").startswith(substring("line_b", 1, _SHORTEST_PIECE))
    has_similar_prefix = _prefixes_within_edit_distance(
        *map(col, ["line_a", "line_b", "allowed"])
    )
    pairs = pairs.filter(
        (col("length") > _SHORT_LINE_LENGTH) | has_same_prefix | has_similar_prefix
    )
    word_arrays = split("line_a", " ").alias("ours"), split("line_b", " ").alias(
        "theirs"
    )
    pairs = pairs.select("a", "b", "allowed", *word_arrays)

    # Strip common leading words, then reverse and repeat for trailing words. Neither affects the edit distance.
    sides = ("ours", "theirs")
    for _ in range(2):
        first_mismatch = array_position(
            array_append(zip_with(*sides, lambda a, b: a.eqNullSafe(b)), False), False
        )
        remaining_words = {
            side: reverse(F.slice(side, col("first_change"), size(side)))
            for side in sides
        }
        pairs = pairs.withColumn("first_change", first_mismatch).withColumns(
            remaining_words
        )

    trimmed_texts = {
        f"{side}_core": array_join(array_append(side, ""), " ") for side in sides
    }
    pairs = pairs.withColumns(trimmed_texts)
    max_edits = col("allowed")
    left, right = map(col, trimmed_texts)

    def is_within_distance(threshold: Column) -> Column:
        return _prefixes_within_edit_distance(
            left, right, threshold
        ) & _is_within_edit_distance(left, right, threshold)

    passes_upper_bound = (_wordwise_upper_bound(*sides) <= max_edits) | (
        _piecewise_upper_bound(left, right, max_edits) <= max_edits
    )
    passes_lower_bound = _letter_count_lower_bound(left, right) <= max_edits
    is_similar = passes_upper_bound | (
        passes_lower_bound
        & (is_within_distance(max_edits / _NARROWING) | is_within_distance(max_edits))
    )
    return (
        _with_pushdown_barrier(pairs, "similar", is_similar)
        .filter("similar")
        .select("a", "b")
    )


def _with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator to block predicate pushdown, which would duplicate its expressions."""
    return rows.withColumn(name, explode(array(value)))


def _is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    return call_function("levenshtein", left, right, max_edits.cast("int")) >= 0


def _prefixes_within_edit_distance(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Compare prefixes to reject chance seed matches early. Always true for texts within ``max_edits`` of each other.

    Removing the same number of trailing characters from both texts never increases their edit distance.
    """
    prefix_length = (max_edits * _HEAD_PER_EDIT).cast("int") + _HEAD_MARGIN
    trim_length = (
        greatest(F.length(left), F.length(right), prefix_length) - prefix_length
    )
    return _is_within_edit_distance(
        *(F.left(text, F.length(text) - trim_length) for text in (left, right)),
        max_edits,
    )


def _letter_count_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on edit distance: half the total difference in length and in selected letter counts.

    Each edit changes either two counts, or one count and the length.
    """
    letters = array_distinct(
        split(
            concat(
                *(substring(text, 1, _COUNTED_PREFIX_LENGTH) for text in (left, right))
            ),
            "",
        )
    )

    def add_count_difference(acc: Column, letter: Column) -> Column:
        left_count, right_count = (
            F.length(text) - F.length(replace(text, letter)) for text in (left, right)
        )
        return acc + F.abs(left_count - right_count)

    return (
        aggregate(
            letters,
            F.abs(F.length(left) - F.length(right)).cast("long"),
            add_count_difference,
        )
        / 2
    )


def _wordwise_upper_bound(left_column: str, right_column: str) -> Column:
    """Return an upper bound on edit distance: the cost of replacing every word that differs at the same position."""

    def replacement_cost(left_word: Column, right_word: Column) -> Column:
        return when(left_word == right_word, 0).otherwise(
            greatest(F.length(left_word), F.length(right_word)) + 1
        )

    return aggregate(
        zip_with(left_column, right_column, replacement_cost),
        lit(0).cast("long"),
        lambda acc, cost: acc + cost,
    )


def _piecewise_upper_bound(left: Column, right: Column, max_edits: Column) -> Column:
    """Sum the edit costs of the segments between anchors, ending the anchor search once ``max_edits`` is exceeded.

    However the two texts are split, their segment costs add up to at least the edit distance. A misplaced anchor can
    therefore make the bound inconclusive for a similar pair, but never causes a false positive.
    """
    segment_length = greatest(
        lit(_SHORTEST_PIECE), ceil(octet_length(left) / _MOST_PIECES).cast("int")
    )

    def add_segment(acc: Column, left_pos: Column, right_pos: Column) -> Column:
        lengths = left_pos - acc["ours"], right_pos - acc["theirs"]
        a = substring(left, acc["ours"], lengths[0])
        b = substring(right, acc["theirs"], lengths[1])
        replacement_cost = greatest(*lengths)
        edits = (
            when(a == b, 0)
            .when(replacement_cost > segment_length * _MAX_GAP, replacement_cost)
            .otherwise(levenshtein(a, b))
        )
        return struct(
            left_pos.alias("ours"),
            right_pos.alias("theirs"),
            (acc["edits"] + edits).alias("edits"),
        )

    def advance_to_anchor(acc: Column, left_pos: Column) -> Column:
        search_window = substring(
            right, acc["theirs"], (left_pos - acc["ours"]) * _REACH + _ANCHOR_LENGTH
        )
        anchor_pos = when(
            acc["edits"] <= max_edits,
            instr(search_window, substring(left, left_pos, _ANCHOR_LENGTH)),
        )
        return _let(
            anchor_pos,
            lambda pos: when(
                pos > 0, add_segment(acc, left_pos, acc["theirs"] + pos - 1)
            ).otherwise(acc),
        )

    return aggregate(
        sequence(lit(1), F.length(left) + 1, segment_length),
        struct(lit(1).alias("ours"), lit(1).alias("theirs"), lit(0).alias("edits")),
        advance_to_anchor,
        lambda acc: add_segment(acc, F.length(left) + 1, F.length(right) + 1)["edits"],
    )


def _remove_lines(docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    line_numbers_by_doc = lines_to_remove.groupBy("key").agg(
        sort_array(collect_set("number")).alias("numbers")
    )
    joined_docs = join_by_computed_key(
        docs, row_key(docs), LookupTable(line_numbers_by_doc, "key")
    )
    text = col("row.text")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "numbers")
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    return unpack_rows(
        joined_docs,
        text=when(col("numbers").isNull(), text).otherwise(
            _let(_split_lines(text), rebuild_text)
        ),
        n_lines=when(text_or_empty("row.text") == "", 0)
        .otherwise(size(_split_lines(text)))
        .cast("long"),
        removed_lines=coalesce("numbers", array().cast("array<int>")),
    )
