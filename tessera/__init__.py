"""tessera: delimited-text analytics, table profiling, feature encoding and
model training on Spark DataFrames.

Every job is a Spark plan: text and CSV sources are read into DataFrames,
parsed with built-in column expressions, aggregated with partial (map-side)
aggregation, and models are fitted with MLlib.  Only model-sized values
(coefficients, centers, category lists) ever reach the driver.

Layout:

- ``sources``    readers for the raw inputs (text lines, CSV, Parquet tables)
- ``functions``  column expressions: field splitting, tokens, keyed hashing
- ``operators``  reusable DataFrame operators: aggregates, profiling,
                 sampling, de-duplication, feature encoding, curves, metrics
- ``models``     MLlib training and scoring helpers
- ``plans``      end-to-end jobs over the six raw tables
- ``streaming``  Structured Streaming jobs and the keyed table they merge into
"""

__version__ = "0.1.0"
