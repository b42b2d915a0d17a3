"""hirestar: a job-postings warehouse built as Spark DataFrame jobs.

The library turns a raw feed of posting versions, plus the replies of a text
analysis service, into an audited star schema (six dimensions, one fact table,
a skill bridge and two annotation tables) and answers reporting questions over
it.  Every step is a DataFrame-to-DataFrame function, so Catalyst plans the
whole load and the same code runs on a laptop or on a cluster.

Sub-packages:

* ``sources``   -- declared-schema readers, conforming, sampling and sinks.
* ``functions`` -- column builders for the scalar rules (salary parsing,
  sentiment labels, skill splitting, payload parsing, calendar attributes).
* ``operators`` -- generic set-based operators: key assignment, dimension
  upserts, child-table syncs, change classification, checks, text analysis,
  graph and approximate statistics.
* ``plans``     -- the job-postings configuration: the warehouse load, views,
  reports, lookups, deletes, incremental loading and analytics.
* ``streaming`` -- Structured Streaming jobs over the postings feed.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
