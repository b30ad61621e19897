"""loanpulse: lending analytics as Spark DataFrame jobs.

The package turns raw lending records (loan applications, account transactions,
customer master data and two lookup tables) into staged models, intermediate
models and three marts, checks every layer with declarative data-quality rules,
and publishes results safely. Everything is expressed with the DataFrame API so
that Catalyst plans, prunes and distributes the work.

Subpackages:

* ``functions`` - column expressions shared by the models.
* ``sources`` - readers: Parquet tables, JSON feed files and their validation,
  CSV seeds, parallel mock-data generators.
* ``sinks`` - writers: versioned publishing, JSON Lines and JDBC exports.
* ``operators`` - staging, models, marts, quality checks and analytic reports.
* ``plans`` - multi-step jobs: gated refresh, layer rebuild, upserts,
  incremental folds and point-in-time rebuilds.
* ``streaming`` - Structured Streaming jobs over extraction-ordered records.
* ``jobs`` - one runnable function per report or mart, ``job(spark, root)``.
"""

__version__ = "0.1.0"
