"""Schemas of the log tables that jobs append to and the catalog views that reports read."""

QUARANTINE_SCHEMA = "feed string, file_path string, record_key string, column_name string, bad_value string"
REFUSED_FILES_SCHEMA = (
    "feed string, file_path string, faulty_records bigint, reason string"
)
PROFILE_LOG_SCHEMA = (
    "run_id string, table_name string, column_name string, metric string, metric_value string, "
    "profiled_at timestamp_ntz"
)
ANOMALY_LOG_SCHEMA = (
    "run_id string, anomaly_id string, table_name string, record_id string, "
    "anomaly_type string, details string, detected_at timestamp_ntz"
)
DETECTION_LOG_SCHEMA = (
    "run_id string, anomaly_type string, flag_count bigint, detected_at timestamp_ntz"
)
RUN_SUMMARY_LOG_SCHEMA = "run_id string, layer string, table_name string, row_count bigint, run_timestamp timestamp_ntz"
GATE_LOG_SCHEMA = (
    "run_id string, gate_no int, check_no int, check_name string, observed bigint, "
    "expected bigint, passed boolean, checked_at timestamp_ntz"
)
REFRESH_LOG_SCHEMA = (
    "run_id string, batch_no bigint, new_rows map<string, bigint>, gate_1 string, gate_2 string, "
    "gate_3 string, silver_orders bigint, gold_orders bigint, gold_revenue decimal(38,2), "
    "refreshed_at timestamp_ntz"
)

METRIC_RESULTS_SCHEMA = (
    "measurement_time timestamp_ntz, table_name string, table_schema string, metric_name string, "
    "metric_schema string, metric_database string, argument_names string, value bigint"
)
METRIC_BINDINGS_SCHEMA = (
    "metric_name string, ref_entity_name string, ref_arguments string, schedule string, "
    "schedule_status string, table_schema string"
)
TABLE_CATALOG_SCHEMA = (
    "table_schema string, table_name string, table_type string, row_count bigint, bytes bigint, "
    "last_altered timestamp_ntz"
)
TAG_REFERENCES_SCHEMA = (
    "tag_name string, tag_value string, object_database string, object_schema string, "
    "object_name string, domain string, column_name string"
)
LANDING_RECORDS_SCHEMA = (
    "file_path string, record_no bigint, arrived_at timestamp_ntz, raw_text string"
)
