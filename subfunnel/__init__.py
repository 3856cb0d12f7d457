"""Subscription funnel and lifetime-value analytics on Spark.

The package turns a raw feed of trial starts and weekly renewals into data
quality reports, trial-to-payment funnels, conversion and churn rates,
lifetime-value estimates and flow-diagram edge lists.  Every public function
is a lazy DataFrame transformation: nothing is collected to the driver and
Catalyst plans the scans, shuffles and aggregations.

Layout:

* ``sources``   -- readers for the event table, CSV exports and side tables.
* ``functions`` -- reusable column expressions (predicates, regions, ratios).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- named jobs that read tables from a folder and compose operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
