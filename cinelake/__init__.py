"""cinelake: a Spark-native Bronze/Silver/Gold engine for movie-ratings data.

Every public function takes DataFrames (or a SparkSession and paths) and
returns DataFrames or Columns. Nothing is collected to the Spark driver and
nothing is printed; callers decide when to run actions.

Sub-packages:

* ``functions`` - column expressions (release year, epoch conversion, genre
  splitting, exact half-up means).
* ``operators`` - reusable DataFrame operators (validation filters, preferred
  deduplication, lookups, ranking, top-k, sketches, graph and similarity).
* ``sources`` - CSV/Parquet readers and writers, catalog delta parsing and
  file-level table profiles.
* ``plans`` - the cleaning, analytics, incremental-merge and batch jobs built
  from the operators.
* ``streaming`` - Structured Streaming ingestion and windowed feed reports.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
