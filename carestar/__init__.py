"""carestar: clinic intake records to a trustworthy star schema, on Spark.

Cleans raw patient, visit and treatment feeds, builds a four-table star
(patients, doctors, visits, treatments), and answers reporting and
data-quality queries over it. Subpackages:

- ``functions``: column expressions (coercion, name casing, time arithmetic)
- ``operators``: generic, skew-aware building blocks (keep-first, look-backs,
  exact percentiles, connected components)
- ``sources``: readers and writers (intake tables, landed CSV lines, silver and gold)
- ``plans``: the cleaning, star build, analytics, quality checks and pipeline
- ``streaming``: incremental versions of the intake jobs
"""
