"""fareline: a Spark-native build of a quality-checked taxi-trip star schema.

Monthly trip files are landed with lineage, cleaned, keyed, deduplicated and
reference-checked into a silver table, projected into a trip-grain fact, gated
by data-quality checks and served through marts.  Every step is a
``DataFrame -> DataFrame`` function so that full builds, month reloads and
streaming jobs share one set of rules.

Sub-packages:

* ``functions``  -- column expressions (minute arithmetic, keys, rounding, ratios)
* ``sources``    -- file scans, landing, and the published-table store
* ``operators``  -- generic relational building blocks (joins, windows, aggregates)
* ``plans``      -- the trip domain: dimensions, silver, fact, gates, marts, audits
* ``streaming``  -- Structured Streaming versions of the landing and silver jobs
* ``jobs``       -- runnable entry points taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
