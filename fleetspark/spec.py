"""Names and constants of the engine-telemetry data model.

A *unit* is one engine (``engine_id``); a *cycle* is one operating cycle, the
unit's logical clock.  Every reading carries three operating settings and 21
sensors.  The constants below are the defaults of the jobs; every job takes
them as parameters so nothing is tied to one fleet.
"""

from __future__ import annotations

UNIT = "engine_id"
CYCLE = "cycle"
KEYS = (UNIT, CYCLE)

SETTINGS = ("op_setting_1", "op_setting_2", "op_setting_3")
ALL_SENSORS = tuple(f"sensor_{i}" for i in range(1, 22))
MEASUREMENTS = SETTINGS + ALL_SENSORS
REQUIRED_COLUMNS = KEYS + MEASUREMENTS

# Sensors that carry wear signal; 1, 5, 6, 10, 16, 18 and 19 are dropped.
SIGNAL_SENSORS = (
    "sensor_2", "sensor_3", "sensor_4", "sensor_7", "sensor_8", "sensor_9",
    "sensor_11", "sensor_12", "sensor_13", "sensor_14", "sensor_15",
    "sensor_17", "sensor_20", "sensor_21",
)

MAX_RUL = 125          # remaining-life labels are capped at this many cycles
SEQUENCE_LENGTH = 30   # readings per model window
SEED = 42

# Severity thresholds on a normalised anomaly score in [0, 1].
WARNING_THRESHOLD = 0.55
CRITICAL_THRESHOLD = 0.80

PRIORITIES = ("Critical", "High", "Medium", "Low")
ACTION_REPLACE = "Replace Component Soon"
ACTION_INSPECT = "Immediate Inspection Required"
ACTION_SCHEDULE = "Schedule Maintenance"
ACTION_MONITOR = "Continue Monitoring"
