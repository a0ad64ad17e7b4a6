"""Business constants shared by all jobs. Operators use them as overridable defaults."""

from datetime import timedelta

# Timing of the monitor and its dashboard.
WINDOW = timedelta(minutes=5)
MAX_DELAY = timedelta(seconds=120)
TRIGGER_INTERVAL = timedelta(seconds=60)
DASHBOARD_REFRESH = timedelta(minutes=5)
DASHBOARD_LOOKBACK = timedelta(minutes=30)

# Inclusive failure rate thresholds for amber and red gateway health.
AMBER_RATE = 0.3
RED_RATE = 0.5
GREEN, AMBER, RED = "green", "amber", "red"

# Message routes. The last two are also used as dead-letter reasons.
ON_TIME = "on_time"
INVALID_SCHEMA = "invalid_schema"
LATE_ARRIVAL = "late_arrival"
REJECT_REASONS = (INVALID_SCHEMA, LATE_ARRIVAL)

# Values that producers are expected to send. Validation does not enforce them.
PAYMENT_EVENT_TYPE = "payment_attempted"
GATEWAYS = ("stripe", "paypal", "mercadopago")
CURRENCIES = ("USD", "CLP", "EUR")
SUCCESS = "success"
FAILURE = "failure"
TIMEOUT = "timeout"
STATUSES = (SUCCESS, FAILURE, TIMEOUT)

# Placeholder shown in reports for a missing currency or customer.
UNKNOWN = "(unknown)"

# A payment missing any of these fields is invalid.
REQUIRED_PAYMENT_FIELDS = (
    "event_id",
    "event_timestamp",
    "order_id",
    "amount",
    "gateway",
    "status",
)

# Sort columns that order messages by arrival at the broker.
ARRIVAL_ORDER = ("ingest_ts", "msg_partition", "msg_offset")
