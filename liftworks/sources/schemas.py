"""Explicit schemas. Inference is never used, so empty locations are read with the same schema."""

EVENT_COLUMNS = ("event_id", "user_id", "event_type", "event_ts", "properties")

_EVENT_SCHEMA = "event_id string, user_id string, event_type string, event_ts timestamp, properties string"

RAW_EVENTS = f"{_EVENT_SCHEMA}, ingested_at timestamp"

EVENT_LOADS = f"arrival_no bigint, load_id bigint, {_EVENT_SCHEMA}"

INGEST_REQUESTS = (
    "request_id bigint, received_at timestamp, endpoint string, body string"
)

USER_PROFILES = "user_id string, created_at timestamp, country string, device string, channel string"

EXPERIMENT_DEFS = """
    experiment_id string, experiment_name string, target_metric string,
    variants array<struct<name: string, weight: double>>"""

ARM_COMPARISONS = """
    comparison_id bigint, experiment_id string, control_users bigint, control_conversions bigint,
    treatment_users bigint, treatment_conversions bigint, confidence_level double,
    min_sample_size int"""

SUMMARY_DOCUMENTS = (
    "document_id bigint, site_id string, exported_at timestamp, body string"
)

# Input table schemas, keyed by table name in the data directory.
INPUT_TABLES = {
    "raw_events": RAW_EVENTS,
    "event_loads": EVENT_LOADS,
    "ingest_requests": INGEST_REQUESTS,
    "user_profiles": USER_PROFILES,
    "experiment_defs": EXPERIMENT_DEFS,
    "arm_comparisons": ARM_COMPARISONS,
    "summary_documents": SUMMARY_DOCUMENTS,
}

# The collector stores lineage columns for each event in the event table's files.
COLLECTED_EVENTS = f"{RAW_EVENTS}, received_at timestamp, request_id bigint, event_index int, sent_event_id string"

REJECTED_REQUESTS = f"{INGEST_REQUESTS}, status string, errors string"

RECEIPTS = "request_id bigint, is_rejected boolean, accepted bigint, duplicate_count bigint, errors string"

REFUSED_ROWS = f"{EVENT_LOADS}, missing_columns string"

USER_JOURNEYS = """
    user_id string, first_page_view_at timestamp, first_signup_at timestamp,
    first_purchase_at timestamp, page_view_count bigint, click_count bigint, signup_count bigint,
    purchase_count bigint, first_purchase_plan string, first_purchase_amount double,
    assigned_at timestamp, total_events bigint, reached_page_view boolean, reached_signup boolean,
    reached_purchase boolean, is_converted boolean"""

DAILY_SKETCHES = (
    "event_type string, event_date date, event_count bigint, user_sketch binary"
)

FUNNEL = """
    step string, step_order int, users_reached bigint, total_users bigint,
    conversion_rate_pct double, prev_step_users bigint, step_conversion_rate_pct double"""

# Schema of the exported summary document.
SUMMARY = """
    funnel array<struct<
        step: string, step_order: int, users: bigint, conversion_rate_pct: double,
        step_conversion_rate_pct: double>>,
    experiments array<struct<
        experiment_id: string,
        variants: array<struct<
            name: string, users: bigint, conversions: bigint, conversion_rate: double>>,
        analysis: struct<
            absolute_uplift: double, relative_uplift: double, p_value: double, ci_lower: double,
            ci_upper: double, is_significant: boolean, decision: string, reason: string>>>,
    event_summary array<struct<event_type: string, count: bigint, unique_users: bigint>>"""

SUMMARY_SECTIONS = ("funnel", "experiments", "event_summary")

ANALYSIS_KEYS = (
    "absolute_uplift",
    "relative_uplift",
    "p_value",
    "ci_lower",
    "ci_upper",
    "is_significant",
    "decision",
    "reason",
)
