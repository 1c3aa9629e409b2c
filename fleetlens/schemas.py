"""Declared schemas of the tables the jobs read and write."""

METRIC_LINES = "topic_partition INT, topic_offset BIGINT, ingest_time TIMESTAMP, value STRING"
METRIC_POINTS = (
    "seq BIGINT, host STRING, time TIMESTAMP, item STRING, item_value DOUBLE, item_tag STRING"
)
# Points derived from raw observations, in the column order of the agent's output.
DERIVED_POINTS = (
    "host STRING, time TIMESTAMP, item STRING, item_value DOUBLE, item_tag STRING, seq BIGINT"
)
INGESTED_POINTS = (
    "topic_partition INT, seq BIGINT, host STRING, time TIMESTAMP, item STRING, "
    "item_value DOUBLE, item_tag STRING"
)
INVENTORY_LINES = "file STRING, line_no BIGINT, text STRING"
CHECK_RULES = (
    "section STRING, subject STRING, item STRING, threshold DOUBLE, lookback_minutes INT, "
    "by_tag BOOLEAN, as_percent BOOLEAN, use_yn STRING"
)
COLLECTION_RUNS = "host STRING, time TIMESTAMP, log_readable BOOLEAN"
MOUNT_SNAPSHOTS = (
    "host STRING, time TIMESTAMP, mount STRING, fs_type STRING, use_pct STRING, "
    "inode_pct STRING, listable BOOLEAN, options STRING"
)
PROCESS_SNAPSHOTS = "host STRING, time TIMESTAMP, line STRING"
LOG_LINES = "host STRING, time TIMESTAMP, file STRING, inode BIGINT, line_no BIGINT, line STRING"
LOG_OFFSETS = "host STRING, file STRING, inode BIGINT, next_line BIGINT"
AGENT_SETTINGS = (
    "host STRING, data_centre STRING, time_zone STRING, excluded_paths ARRAY<STRING>"
)
AGENT_FILE_LINES = "file STRING, line_no BIGINT, text STRING"
FINDINGS = (
    "subject STRING, host STRING, time TIMESTAMP, item_value DOUBLE, item_tag STRING, "
    "value_text STRING"
)
TIMED_FINDINGS = "as_of TIMESTAMP, " + FINDINGS
# The fields of one wire line: module|host|yyyyMMddHHmmss|item|value[|tag]
WIRE_FIELDS = (
    "module STRING, host STRING, event_time STRING, item STRING, item_value STRING, "
    "item_tag STRING"
)
