"""tabulon: Spark-native table analytics and model workflows.

The package turns raw landed text (JSON lines and comma-separated files kept
one row per physical line) into typed tables, reports over them, and fits,
applies and evaluates linear regression, decision tree and k-means models.
Every operator takes and returns DataFrames; callers own the SparkSession.

Layout:

* ``functions``  column expressions (number parsing, line clean-up, hashing)
* ``sources``    readers for landed line tables, JSON strings and schemas
* ``operators``  relational, statistics, sampling, feature and model operators
* ``plans``      the end-to-end jobs (HR report, fuel regression, flower tree,
                 car segments) built from the operators
* ``streaming``  the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
