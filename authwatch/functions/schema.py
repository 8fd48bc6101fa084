"""Event and serving-table schemas, rule names and detector defaults."""

from __future__ import annotations

from pyspark.sql import types as T

# The wire event: a UTF-8 JSON object with these four fields, all nullable.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("port", T.IntegerType()),
        T.StructField("ts", T.DoubleType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]
ARCHIVE_COLUMNS = EVENT_FIELDS + ["event_time"]

# Rule names written to the alerts table.
RULE_BURST = "failed_login_burst"
RULE_BLACKLIST = "blacklisted_ip"

# The failed-login action, compared exactly.
FAILED_LOGIN = "login_fail"

# The four actions the producer sends, in the order the dashboard lists them.
KNOWN_ACTIONS = ["login_ok", "login_fail", "connect", "port_scan"]

# Severity scale from most to least severe.
SEVERITY_SCALE = ["critical", "high", "medium", "low"]

# Detector defaults: 30 s tumbling windows, 30 s watermark delay, a burst is
# more than 5 failures, and more than 10 failures is graded high.
WINDOW = "30 seconds"
WATERMARK_DELAY = "30 seconds"
BURST_THRESHOLD = 5
HIGH_ABOVE = 10

# Events whose time runs more than this far ahead of the broker clock are
# ignored by the detectors (a millisecond `ts` would otherwise push the
# watermark past every real event).
MAX_AHEAD_SECONDS = 600

# Serving-table column rules.
ALERT_IP_MAX = 64
ALERT_RULE_MAX = 64
SEVERITY_MAX = 16
ACTION_MAX = 32
INT32_MAX = 2**31 - 1

ALERT_COLUMNS = ["window_start", "window_end", "ip", "rule", "count", "severity"]
COUNT_COLUMNS = ["window_start", "window_end", "action", "count"]

# Tables of detector results kept by key.
ALERT_KEYS = ["window_start", "ip", "rule"]
COUNT_KEYS = ["window_start", "action"]
KEYED_ALERTS = "window_start timestamp, window_end timestamp, ip string, rule string, count long, severity string"
KEYED_COUNTS = "window_start timestamp, window_end timestamp, action string, count long"
