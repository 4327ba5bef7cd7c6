"""Air-quality and weather analytics on Apache Spark."""
