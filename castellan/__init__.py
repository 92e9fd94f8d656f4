"""castellan: batch analytics on Spark for a rental database, a flower-measurement
feature pipeline with random-forest training, and a paged sales feed ingested into
raw JSON and typed Avro zones.

Every job is written with DataFrames, Spark SQL and MLlib so that Catalyst plans it
and the work is spread over the cluster; the driver only ever sees bounded results
such as statistics, boundaries, category lists and model metrics.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
