"""Feature assembly, tree regression and model diagnostics for person-level data on Apache Spark."""

__version__ = "0.1.0"
