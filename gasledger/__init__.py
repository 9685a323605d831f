"""gasledger: set-based Spark jobs for a bottled-gas distributor's ERP data.

The package re-expresses the stock, returnable-cylinder, procurement, sales,
distributor-tier, people and governance routines of a row-at-a-time ERP layer
as DataFrame operators that handle every key of a table at once.

Layout:

* ``sources``   - declared schemas and readers for the raw extracts.
* ``functions`` - reusable Column expressions (rounding, calendar, bands).
* ``operators`` - pure DataFrame -> DataFrame business operators.
* ``plans``     - named jobs of ``(spark, data_dir)`` that read the tables and
  run the operators; each has reference SQL beside it where its result can be
  stated exactly.
* ``streaming`` - the streaming stock balance maintainer.
* ``sinks``     - snapshot publishing and partitioned appends.
"""

__version__ = "0.1.0"
