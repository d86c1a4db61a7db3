"""fleetwatch: fleet-health and data-pipeline backlog checks on Spark.

Every check is a function from DataFrames to a lazy DataFrame built from
built-in Spark expressions, so Catalyst plans the joins, pushes filters into
the Parquet scans and runs the work on the cluster.  Nothing is collected to
the driver.

Modules:

* ``sources``   - table schemas and readers, saved-result parsing, dated sinks
* ``functions`` - column expressions (unit scaling, bands, time text, tokens)
* ``operators`` - the checks and summaries, grouped by subject
* ``plans``     - whole runs: reports, dated jobs, the command line
* ``streaming`` - Structured Streaming versions of the stateful summaries
"""

__version__ = "0.1.0"
