"""reelframe: Spark-native analytics for a movie-rating service.

The package answers questions about three tables -- user profiles, a movie
catalogue and the ratings users give -- plus the raw ``::``-delimited landing
files new records arrive in and a change feed of profile edits.  Every job is a
function from DataFrames to a DataFrame, so Catalyst plans it as a whole:
filters reach the scans, aggregations run partially before each shuffle and
joins are chosen (and re-planned) by adaptive execution.

Layout:

* ``reelframe.functions``  -- column expressions (trimming, parsing, genres ...)
* ``reelframe.operators``  -- reusable DataFrame operators (filters, joins,
  aggregates, top-k, graph and sketch building blocks)
* ``reelframe.sources``    -- delimited text readers and writers, parquet tables,
  versioned snapshot tables
* ``reelframe.plans``      -- the jobs themselves, grouped by subject
* ``reelframe.streaming``  -- Structured Streaming versions of the running jobs
"""

__version__ = "0.1.0"
