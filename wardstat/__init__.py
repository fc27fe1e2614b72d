"""wardstat: hospital encounter analytics on Spark.

Ingest validates delivered CSV lines into a typed encounter table; reports aggregate that table;
chart datasets and findings reshape the reports. Everything is a DataFrame function that
Catalyst plans and Spark executes across the cluster.
"""

__version__ = "0.1.0"
