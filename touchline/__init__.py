"""touchline: Spark jobs that turn raw football statistics exports into a cleansed layer and summary marts.

Every transform is a DataFrame expression, so one job serves a single league season or every
competition at once.  Modules:

- ``sources``    reading raw tables, landing CSV files, catalog layers and table writes
- ``functions``  column-level parsing and arithmetic (``Column -> Column``)
- ``operators``  reusable relational building blocks (team rows, extremes, numbering, profiling)
- ``plans``      the data products: cleansing, marts, analytics, player tables and models
- ``streaming``  Structured Streaming versions of ingestion and live tables
"""

__version__ = "0.1.0"
