"""Shared constants for events, experiments and decisions."""

# The event types that the collector accepts.
EVENT_TYPES = (
    "page_view",
    "click",
    "signup",
    "purchase",
    "experiment_assignment",
    "custom",
)

# Funnel steps, in order.
FUNNEL_STEPS = ("page_view", "signup", "purchase")

# The two arms compared in an A/B test.
CONTROL = "control"
TREATMENT = "treatment"

# Possible experiment decisions.
SHIP = "SHIP"
DO_NOT_SHIP = "DO NOT SHIP"
INCONCLUSIVE = "INCONCLUSIVE"
DECISIONS = (SHIP, DO_NOT_SHIP, INCONCLUSIVE)

# Collector endpoints for a batch of events and for a single event.
BATCH_ENDPOINT = "/ingest"
SINGLE_ENDPOINT = "/ingest/single"

# Columns that must be non-null in every stored event.
REQUIRED_EVENT_COLUMNS = ("event_id", "user_id", "event_type", "event_ts")

# User profile columns used to segment results.
SEGMENT_DIMENSIONS = ("country", "device", "channel")
