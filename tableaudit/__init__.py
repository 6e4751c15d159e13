"""Data-quality profiling, validation and rule management on Apache Spark."""

__version__ = "0.1.0"
