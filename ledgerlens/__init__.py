"""Credit-risk and card-fraud analytics on Spark.

Sub-packages:

* ``sources``   raw table schemas and readers, CSV files, the warehouse.
* ``functions`` column expressions and the feature-text parser.
* ``operators`` DataFrame-to-DataFrame analytics and checks.
* ``plans``     jobs that read a data folder and chain operators.
* ``streaming`` Structured Streaming versions of the transaction jobs.
"""
