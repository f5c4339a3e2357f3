"""starmart: a supply-chain order warehouse built on Spark DataFrames.

Raw source tables are staged verbatim, turned into customer, supplier, product
and calendar dimensions with hashed surrogate keys, order and order-line facts
in exact decimal arithmetic, type-2 history of the changing dimensions, data
quality reports and business KPIs.  Every step is a DataFrame transformation;
I/O happens only at the edges (``starmart.sources``).

Sub-packages:

* ``functions``  - column expressions: surrogate keys, wall-clock time, money, calendar.
* ``sources``    - raw table reads, warehouse layers with safe replacement, loads.
* ``operators``  - reusable operators: latest version per key, change-feed state,
                   type-2 history, data-quality checks.
* ``plans``      - the warehouse models, KPIs and analyses built from the operators.
* ``streaming``  - Structured Streaming ingests and live aggregates.
* ``jobs``       - one entry point per job, taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
