"""Service analytics for bus passenger-counter and position telemetry, on PySpark."""

__version__ = "0.1.0"
