"""Strict parsing of bar files in CSV and JSON Lines format.

Each line is parsed in full or rejected; a malformed line never fails its file. Dates are ``2025-03-31``
(midnight UTC) or ``2025-03-31 09:00:00+02:00``. Numbers are parsed from text to decimals without an
intermediate double.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_csv,
    from_json,
    get,
    left,
    length,
    lit,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from barwright.functions.columns import all_of
from barwright.operators.ranking import latest_per_key
from barwright.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    PRICE_TYPE,
    PRICE_COLUMNS,
    SERIES_KEY,
    VALUE_COLUMNS,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d[+-]\d\d:\d\d)?"
_NUMBER_PATTERN = r"-?\d{1,12}(\.\d+)?"
_MAX_INTEGER_DIGITS = 12
# Further digits cannot affect a price's rounding or a volume's integer part.
_SIGNIFICANT_DIGITS = 20
_MIN_EXPONENT = -6

CSV_FIELDS = (
    "date string, "
    + ", ".join(f"{name} {PRICE_TYPE}" for name in PRICE_COLUMNS)
    + ", volume string"
)
JSON_FIELDS = ", ".join(f"{name} string" for name in ("date", *VALUE_COLUMNS))
# Captures the text up to the next number outside a string, then the number itself if it is a valid JSON value.
_NEXT_JSON_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``symbol=<symbol>/timeframe=<label>/<file_id>.<csv or json>`` files under ``path`` as numbered lines.

    Each file holds one broker response and is read by a single task, which allows its lines to be numbered.
    """
    files = spark.read.schema("value string, symbol string, timeframe string").text(
        str(path), wholetext=True
    )
    file_name = col("_metadata.file_name")
    lines = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    return files.select(
        file_name.alias("name"),
        *SERIES_KEY,
        posexplode(lines).alias("position", "line"),
    ).select(
        substring_index("name", ".", 1).cast("long").alias("file_id"),
        (col("position") + 1).alias("line_no"),
        *SERIES_KEY,
        substring_index("name", ".", -1).alias("file_format"),
        "line",
    )


def parse_lines(lines: DataFrame, file_format: str) -> DataFrame:
    """Parse the lines of one format, adding a ``bar`` struct of timestamp and values (null if parsing fails)."""
    parsers = {"csv": _parse_csv, "json": _parse_json}
    if file_format not in parsers:
        raise ValueError(
            f"Unknown bar file format {file_format!r}; expected one of {sorted(parsers)}"
        )
    parsed = parsers[file_format](lines.filter(col("file_format") == file_format))
    is_complete = all_of(col(name).isNotNull() for name in ("ts", *VALUE_COLUMNS))
    return parsed.select(
        *lines.columns, when(is_complete, struct("ts", *VALUE_COLUMNS)).alias("bar")
    )


def deduplicate_parsed_bars(parsed: DataFrame) -> DataFrame:
    """Deduplicate bars by key, keeping the last valid line from the latest file."""
    valid_bars = parsed.filter(col("bar").isNotNull()).select(
        "file_id", "line_no", "symbol", "timeframe", "bar.*"
    )
    return latest_per_key(valid_bars, BAR_KEY, ["file_id", "line_no"]).select(
        *BAR_COLUMNS
    )


def filter_unparsed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse: headers, blank lines and malformed records."""
    return parsed.filter(col("bar").isNull()).drop("bar")


def _prevent_inlining(expression: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter on its result."""
    return explode(array(expression))


def _parse_timestamp(text: Column) -> Column:
    with_offset = when(
        length(text) == len("yyyy-MM-dd"), concat(text, lit(" 00:00:00+00:00"))
    ).otherwise(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), with_offset.try_cast("timestamp"))


def _parse_csv(lines: DataFrame) -> DataFrame:
    is_well_formed = col("line").rlike(
        rf"\A{_DATE_PATTERN}(,{_NUMBER_PATTERN}){{{len(VALUE_COLUMNS)}}}\z"
    )
    fields = from_csv(when(is_well_formed, col("line")), CSV_FIELDS)
    return lines.withColumn("fields", _prevent_inlining(fields)).select(
        *lines.columns,
        _parse_timestamp(col("fields.date")).alias("ts"),
        *(f"fields.{name}" for name in PRICE_COLUMNS),
        substring_index("fields.volume", ".", 1).cast("long").alias("volume"),
    )


def _parse_json(lines: DataFrame) -> DataFrame:
    # Use the line's hash as a sentinel for injected text, since a line will not contain its own hash.
    sentinel = xxhash64("line").cast("string")
    # Quote numbers to preserve their exact text. The sentinel prefix distinguishes them from strings such as "1".
    quoted = regexp_replace(
        "line", lit(_NEXT_JSON_NUMBER), concat(lit('$1"'), sentinel, lit(' $2"'))
    )
    # Spark's parser ignores trailing content after a complete value. To detect it, wrap each line in an array
    # ending in a sentinel object, which parses as the second element only if there is no trailing content.
    wrapped = concat(lit("["), quoted, lit(',{"date":"'), sentinel, lit('"}]'))
    objects = col("objects")
    fields = when(
        (size(objects) == 2) & (get(objects, 1)["date"] == sentinel), get(objects, 0)
    )

    def parse_number(value: Column) -> Column:
        return when(
            value.startswith(sentinel),
            _parse_exact_decimal(substring_index(value, " ", -1)),
        )

    parsed = from_json(wrapped, f"array<struct<{JSON_FIELDS}>>", _STRICT_JSON)
    numbers = col("numbers")
    return (
        lines.withColumn("objects", _prevent_inlining(parsed))
        .withColumn("fields", _prevent_inlining(fields))
        .withColumn(
            "numbers",
            _prevent_inlining(
                transform(
                    array(*(f"fields.{name}" for name in VALUE_COLUMNS)), parse_number
                )
            ),
        )
        .select(
            *lines.columns,
            _parse_timestamp(col("fields.date")).alias("ts"),
            *(
                numbers[index].cast(PRICE_TYPE).alias(name)
                for index, name in enumerate(PRICE_COLUMNS)
            ),
            numbers[len(PRICE_COLUMNS)].cast("long").alias("volume"),
        )
    )


def _parse_exact_decimal(text: Column) -> Column:
    """Parse a JSON number of any length and exponent as a decimal, truncating without rounding; null on overflow."""
    pattern = r"(-?)(\d+)\.?(\d*)[eE]?(.*)"
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, pattern, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    power = (
        length(digits)
        - length(fraction)
        + coalesce(exponent.try_cast("double"), lit(0))
    )
    normalized = concat(
        sign,
        lit("0."),
        left(digits, lit(_SIGNIFICANT_DIGITS)),
        lit("e"),
        power.try_cast("int"),
    )
    truncates_to_zero = (digits == "") | (power < _MIN_EXPONENT)
    decimal_type = f"decimal(38,{_SIGNIFICANT_DIGITS - _MIN_EXPONENT})"
    return (
        when(truncates_to_zero, "0")
        .when(power <= _MAX_INTEGER_DIGITS, normalized)
        .cast(decimal_type)
    )
