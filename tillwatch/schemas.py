"""Explicit schemas for the landing tables, so jobs skip the file footer scan needed for schema inference."""

# The nine payment fields and their types, in serialization and validation order.
PAYMENT_FIELDS = {
    "transaction_id": "string",
    "user_id": "bigint",
    "amount": "double",
    "merchant": "string",
    "timestamp": "string",
    "is_fraud": "boolean",
    "payment_method": "string",
    "location": "string",
    "device_id": "string",
}

# Optional payment fields added by newer producers.
EVOLVED_FIELDS = {"currency": "string", "channel": "string"}

PAYMENT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in PAYMENT_FIELDS.items())

LANDED_SCHEMAS = {
    "raw_transactions": f"record_id bigint, {PAYMENT_SCHEMA}, received_at timestamp",
    "txn_messages": (
        "msg_offset bigint, topic string, msg_key binary, msg_value binary, msg_timestamp timestamp, "
        "fetched_at timestamp, msg_partition int"
    ),
    "training_samples": (
        "sample_id bigint, amount double, transaction_hour int, is_weekend int, is_high_value int, "
        "fraud_score double, payment_method_code int, user_tx_count int, device_age_days double, is_fraud int"
    ),
    "training_csv_lines": "file_id bigint, line_no int, line_text string",
    "training_runs": "run_id bigint, round_date date, model_name string, run_status string, started_at timestamp",
    "holdout_scores": "example_id bigint, run_id bigint, is_fraud int, probability double",
    "scoring_requests": (
        "request_id bigint, requested_at timestamp, version_header string, user_id bigint, amount double, "
        "merchant string, payment_method string, location string"
    ),
    "explain_requests": (
        "request_id bigint, requested_at timestamp, transaction_id string, fraud_probability double, "
        "amount double, merchant string, features string, query_vector array<float>"
    ),
    "knowledge_docs": "doc_id bigint, doc_text string, doc_vector array<float>",
    "documents": "doc_id bigint, text string",
}
