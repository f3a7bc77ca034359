"""Spark-native analytics for network flows and a web shop."""
