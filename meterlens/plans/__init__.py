"""Ready-made jobs over the standard tables.

Each job is a function of ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``, returning a DataFrame.  Where a job's result
can be stated in SQL, the module keeps that SQL beside the job as a
``*_SQL`` constant; the tests run it in DuckDB over the same tables and
compare.

- ``meters``: daily meter readings joined to households, totals, rankings,
  neighbouring days, low-consumption runs, coverage.
- ``profiles``: cleaning, load curves, bands, rankings and profiling of the
  monthly 24-hour load profiles.
- ``sensors``: daily temperatures, worst air, humidity lag and jumps,
  sequence-keyed messages and tick gaps of the room-sensor log.
- ``ml``: category coding, features, k-means segmentation and the
  consumer-type classifiers.
- ``products``: price and rating cleaning, JSON messages, publishing and
  price outliers of the product list.
- ``topics``: landing, decoding and tables over the topic message log.
- ``ingest``: file-in pipelines that take paths (meter tables, monthly
  export, profile preparation, product and sensor ingest).
"""
