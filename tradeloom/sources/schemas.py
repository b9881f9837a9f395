"""DDL schemas for the feed's tables."""

TOPIC_RECORDS = (
    "record_offset bigint, topic string, partition_id int,"
    " record_key binary, record_value binary, create_time timestamp"
)
RECORD_METADATA = (
    "struct<topic: string, partition_id: int, record_offset: bigint,"
    " record_key: string, create_time: timestamp>"
)
RAW = f"row_id bigint, record_metadata {RECORD_METADATA}, trade_msg string, msg_timestamp double"
STORED_MESSAGES = "stored_id bigint, message string"
MESSAGES = "row_id bigint, message variant"
UPLOADS = "file_id bigint, file_name string, uploaded_at timestamp, file_text string"
RUN_LOG = (
    "run_id bigint, feed string, task_name string, scheduled_time timestamp,"
    " run_state string, input_rows bigint, duration_ms bigint, error_text string"
)
SEND_REQUESTS = "request_id bigint, template_id bigint, trade_number string"
TEMPLATES = "template_id bigint, template_text string"
PARTY_DIRECTORY = (
    "party_code string, party_name string, party_kind string, parent_code string"
)
SCHEMA_FILES = "schema_id bigint, file_name string, file_text string"

# The composite key that identifies a topic record.
RECORD_POSITION_KEY = ("topic", "partition_id", "record_offset")
