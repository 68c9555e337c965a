"""meterflow: smart-meter and packet-log analytics on Apache Spark.

Subpackages:
  functions  column expressions for parsing exported text
  sources    readers and writers (the only code that touches paths)
  operators  DataFrame-to-DataFrame analyses
  plans      named analyses over a data folder and end-to-end jobs
  streaming  Structured Streaming versions of the ingest and counts
"""

__version__ = "0.1.0"
