"""Row-level expressions, built as Spark SQL strings so that a 30-feature formula needs only one JVM call."""
