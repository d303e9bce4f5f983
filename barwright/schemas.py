"""Schemas for the input and stored tables, and column groups shared by operators."""

PRICE_TYPE = "decimal(18,5)"

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
SERIES_KEY = ("symbol", "timeframe")
BAR_KEY = (*SERIES_KEY, "ts")
BAR_COLUMNS = ("ts", *SERIES_KEY, *VALUE_COLUMNS)
SESSION_KEY = ("symbol", "session_date")
BAND_COLUMNS = ("upper_1", "lower_1", "upper_2", "lower_2")

# LOAD_KEY identifies one loader run for one series. DELIVERY_ORDER sets precedence among versions of a bar.
LOAD_KEY = ("load_id", *SERIES_KEY)
DELIVERY_KEY = (*LOAD_KEY, "page", "seq")
DELIVERY_ORDER = ("load_id", "page", "seq")

VALUE_FIELDS = (
    ", ".join(f"{name} {PRICE_TYPE}" for name in PRICE_COLUMNS) + ", volume bigint"
)

BARS = f"ts timestamp, symbol string, timeframe string, {VALUE_FIELDS}"
VERSIONED_BARS = f"{BARS}, load_id bigint, page int, seq int"

VWAP = "ts timestamp, symbol string, session_date date, " + ", ".join(
    f"{name} {PRICE_TYPE}" for name in ("vwap", *BAND_COLUMNS)
)
UNROUNDED_VWAP = VWAP.replace(PRICE_TYPE, "double")

LANDED_BARS = (
    "load_id bigint, symbol string, timeframe string, contract_month string, page int, seq int, "
    "bar_time timestamp, open double, high double, low double, close double, volume double, "
    "landed_at timestamp"
)
REJECTED_BARS = f"{LANDED_BARS}, reject_reason string"

FETCH_REQUESTS = (
    "request_id bigint, load_id bigint, symbol string, timeframe string, page int, "
    "requested_at timestamp, status string, message string"
)

LANDED_LINES = "file_id bigint, line_no int, symbol string, timeframe string, file_format string, line string"

BAR_UPDATES = f"update_id bigint, symbol string, ts timestamp, {VALUE_FIELDS}, received_at timestamp"

SETUP_LABELS = (
    "label_id bigint, symbol string, timeframe string, start_ts timestamp, end_ts timestamp, "
    "label string, annotator string, labelled_at timestamp, note string"
)

INSTRUMENTS = (
    "symbol string, kind string, root string, exchange string, currency string, trading_class string, "
    "volume_symbol string, description string"
)

LOAD_PLAN = "timeframe string, bar_size string, bar_seconds int, page_days int, n_pages int, probe_days int"
