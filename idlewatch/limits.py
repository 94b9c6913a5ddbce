"""Thresholds for fault detection, data quality checks and the circuit breaker."""

# Per-frame fault indicators.
LOW_TRIM_PCT = -8.0
RICH_PROBE_VOLTS = 0.8
IDLE_RPM = 1000.0
MIN_RICH_INDICATORS = 2
WEAK_BATTERY_VOLTS = 12.2
LOW_VOLTS = 12.0

# Fault detection per log or window.
RICH_RATIO_THRESHOLD = 0.05
STRONG_RICH_RATIO_THRESHOLD = 0.10
VERY_LOW_VOLTS = 11.5
ANOMALY_RATIO_THRESHOLD = 0.10

# Data quality checks per log.
MIN_COVERAGE = 0.99
MIN_TRAINING_FRAMES = 10
MIN_DETECTION_FRAMES = 3

# Detector health monitoring.
BREAKER_MIN_CALLS = 10
BREAKER_ERROR_RATE = 0.5
LATENCY_HISTORY = 100

# Features with a standard deviation below this are treated as constant.
MIN_DEVIATION = 1e-6

SEED = 42
