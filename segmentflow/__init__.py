"""segmentflow: segment membership and transition analytics on Spark.

From a log of dated segment observations ("on this day, under this scheme,
this user was in this segment") the library computes how many users held
each segment on every day, how many moved between segments, where everyone
is now and a weighted flow graph of those moves; it also assigns value
segments from recent listening activity. Every operator is a lazy
DataFrame-to-DataFrame function made of Spark's built-in expressions.

Layout:

* ``segmentflow.sources``   - fixed-schema readers, cleaning and ingest
* ``segmentflow.functions`` - column expressions
* ``segmentflow.operators`` - timeline, census, transition, graph,
  segmentation, listening and quality operators
* ``segmentflow.plans``     - reports and batch jobs over a folder of tables
* ``segmentflow.streaming`` - micro-batch jobs that keep results current
"""

__version__ = "0.1.0"
