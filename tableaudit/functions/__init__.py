"""Spark SQL expression builders. They take and return SQL strings, so they compose without JVM calls."""
