"""Explicit schemas for every table, so that no job depends on schema inference.

All timestamps are ``timestamp_ntz`` and hold either UTC or local wall-clock time. Results do not
depend on the session or system time zone.
"""

ROAD_POINTS = "segment_id string, lat double, lon double"

FLOW_POLLS = (
    "poll_id bigint, segment_id string, lat double, lon double, polled_at timestamp_ntz, "
    "http_status int, body string"
)

FLOW_RESPONSE = "flowSegmentData struct<currentSpeed double, freeFlowSpeed double, currentTravelTime int>"

TOPIC = "msg_offset bigint, msg_key binary, msg_value binary, appended_at timestamp_ntz"

MESSAGE = (
    "segment_id string, timestamp_utc string, lat double, lon double, speed_current_kmph double, "
    "speed_freeflow_kmph double, travel_time_sec int, congestion_index double, source string"
)
MESSAGE_FIELDS = tuple(field.split()[0] for field in MESSAGE.split(", "))

SILVER = (
    f"msg_offset bigint, {MESSAGE}, timestamp_utc_ts timestamp_ntz, "
    "timestamp_ist_ts timestamp_ntz, date string, congestion_level double"
)
SILVER_FIELDS = tuple(field.split()[0] for field in SILVER.split(", "))

# Silver read schema for downstream jobs. ``batch_id`` identifies the batch a row arrived in.
READINGS = f"{MESSAGE}, timestamp_ist_ts timestamp_ntz, batch_id bigint"

SPEED_COL = "avg_speed"
INDEX_COL = "avg_congestion_index"
LEVEL_COL = "mean_congestion_level"
MEASURES = (SPEED_COL, INDEX_COL, LEVEL_COL)

WINDOWS = (
    "road_id string, window_start timestamp_ntz, window_end timestamp_ntz, avg_speed double, "
    "avg_congestion_index double, mean_congestion_level double"
)
WINDOW_FIELDS = ("road_id", "window_start", "window_end", *MEASURES)

# Gold write schema. For duplicate windows, the highest ``row_id`` takes precedence. Each window
# stores its reading count or, for a rollup, the number of source windows it aggregates.
COUNT_FIELDS = ("reading_count", "window_count")
STORED_GOLD = f"{WINDOWS}, reading_count bigint, window_count bigint, row_id bigint"
# Gold read schema, including each row's source file metadata.
GOLD = f"{STORED_GOLD}, file_id bigint, written_at timestamp_ntz"

# Legacy writers stored the window start as a string under either of two names, or in a struct.
LEGACY_GOLD = (
    "road_id string, window_start string, `window.start` string, "
    "time_window struct<start_ts timestamp_ntz, end_ts timestamp_ntz>, "
    "avg_speed double, avg_congestion_index double"
)

FEED_ENTRY = (
    "road_id string, timestamp string, avg_speed double, avg_congestion_index double, "
    "congestion_level string"
)
FEED_MESSAGE = f"type string, data array<struct<{FEED_ENTRY}>>"

REQUESTS = (
    "request_id bigint, requested_at timestamp_ntz, endpoint string, road_id string, "
    "model_name string, history_hours int"
)

FORECASTS = (
    "road_id string, model string, predicted_timestamp timestamp_ntz, "
    "predicted_congestion_index double, current_congestion_index double, current_speed double, "
    "last_update timestamp_ntz, confidence_score double"
)
FORECAST_LOG = f"forecast_id bigint, {FORECASTS}"

FEATURE_RANGES = "feature_name string, feature_no int, data_min double, data_max double"
ROAD_FEATURE_RANGES = f"road_id string, {FEATURE_RANGES}"

NETWORK_LAYERS = (
    "model_name string, layer_no int, layer_kind string, n_inputs int, n_units int, "
    "kernel array<double>, recurrent_kernel array<double>, bias array<double>, "
    "recurrent_bias array<double>"
)

FOREST_NODES = (
    "tree_no int, node_no int, left_no int, right_no int, input_no int, threshold double, "
    "node_value double"
)
