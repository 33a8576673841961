"""touchline: football match analytics on Apache Spark.

The library turns league match data (typed match tables, raw comma-separated
match files, saved team and season totals, and a feed of match changes) into
reports: wins, goal averages, stadium usage, head-to-heads, derbies, league
tables, champions, streaks, ratings and more.  Every operator is a function
from DataFrame to DataFrame built on Spark's own DataFrame functions, so the
same code runs on a laptop or on a cluster.

Packages:

* ``touchline.sources``   - readers for tables, raw match lines and saved records
* ``touchline.functions`` - column expressions, text rendering and ranking helpers
* ``touchline.operators`` - the reports, as DataFrame -> DataFrame functions
* ``touchline.plans``     - end-to-end jobs: read tables, run operators, write
* ``touchline.streaming`` - Structured Streaming jobs over the change feed and
  landing folders
"""

__version__ = "0.1.0"
