"""Service parameters shared by every job.

The values are the defaults of the payment service whose behaviour this
library reproduces; each job takes them as keyword arguments so a caller can
run the same plan with other settings.
"""

from __future__ import annotations

from dataclasses import dataclass

# Claims of the deduplication store expire this long (event time) after the
# claiming request's event time.
DEDUP_WINDOW_MS = 86_400_000
# Exactly-once requests whose event time is older than this when they arrive
# are refused as stale.
MAX_EVENT_AGE_MS = 2_592_000_000
# Allowed lateness behind the running maximum event time (the watermark).
ALLOWED_LATENESS_MS = 2_000
# Tumbling window length of the benchmark metrics.
WINDOW_MS = 10_000
# Requests in flight before the stream processor applies back-pressure.
MAX_IN_FLIGHT = 24
# The gateway's configured processing nodes, in routing order.
GATEWAY_NODES = ("NODE_A", "NODE_B", "NODE_C")
# Node that serves requests without a node id, and the gateway's primary node.
DEFAULT_NODE = "NODE_A"
# Suffix appended to the idempotency key of an at-least-once transaction.
ALO_KEY_SUFFIX = "_alo"
# Spacing of the event times of expanded retry attempts.
RETRY_SPACING_MS = 250


@dataclass(frozen=True)
class RunSettingRange:
    """Default and allowed range of one benchmark run setting."""

    default: float
    low: float
    high: float


# Benchmark run settings: default, lower bound, upper bound.
RUN_SETTINGS = {
    "events": RunSettingRange(160, 10, 1000),
    "duplicate_rate": RunSettingRange(0.3, 0.0, 0.8),
    "window_seconds": RunSettingRange(10, 2, 60),
    "delay_ms": RunSettingRange(25, 0, 100),
}
DEFAULT_SEED = 117
# Retry fan-out: default attempts and allowed range.
RETRY_ATTEMPTS = RunSettingRange(3, 1, 20)

ALO = "ALO"
EOS = "EOS"
MODES = (ALO, EOS)
