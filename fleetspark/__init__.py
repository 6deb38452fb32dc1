"""fleetspark: analytics for fleets of sensor-equipped engines on Apache Spark.

From run-to-failure and live telemetry it builds per-unit time-series
features, flags anomalies, scores unit health, forecasts remaining useful
life and turns these into ranked maintenance actions and fleet reports.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks (pandas kernels, stream
# state) are shipped by value, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
