"""carelens: Spark jobs for medical claims, patient rosters and facility stays.

Every operator is a plain function that takes and returns DataFrames, built only
from Spark's own relational operators so Catalyst can prune, push down and plan
the shuffles.  The packages are:

* ``functions`` - column expressions shared by the operators (blank tests,
  strict date parsing, case-insensitive keys, global ranking).
* ``sources`` - readers and writers for tables and delimited files.
* ``operators`` - the data work: claims audit, roster cleanup, program
  qualification, facility stays, dashboard tiles, sketches and clusters.
* ``plans`` - jobs that read a folder of tables and run one operator or a
  whole pipeline; each has the signature ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the running counts.
"""

__version__ = "0.1.0"
