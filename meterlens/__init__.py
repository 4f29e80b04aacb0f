"""meterlens: Spark jobs for smart-meter, home-sensor and product data.

Every public function takes and returns Spark DataFrames (or takes a
SparkSession and paths), so the work is planned by Catalyst and runs on the
cluster.  Subpackages:

- ``sources``: typed scans, catalog tables and Parquet sinks.
- ``functions``: column expressions applied to whole tables.
- ``operators``: aggregations, windows, joins, profiling and ML.
- ``streaming``: topic messages, publishing and landing with Structured Streaming.
- ``plans``: ready-made jobs that read the standard tables from a folder.
"""

__version__ = "0.1.0"
