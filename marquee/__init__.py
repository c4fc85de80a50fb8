"""marquee: batch analytics and machine learning for a viewing-and-shopping service, on Spark.

The library reads the service's raw tables (rating log, viewer profiles, film catalog,
purchase log, labelled web pages and text lines), cleans them, profiles them, builds model
features, trains a rating factor model and binary page classifiers, and evaluates and tunes
them.  Every function takes and returns Spark DataFrames (or Columns), so the work runs as
Catalyst plans on the cluster; only model-sized values (weights, metrics) reach the driver.

Layout:
  sources    -- reading the raw tables and delimited text files, writing text results
  functions  -- column expressions (parsing, tokens, time of day, vectors)
  operators  -- DataFrame-to-DataFrame building blocks (cleaning, profiling, features,
                recommendation, classification, metrics, tuning)
  plans      -- the named jobs: each takes (spark, data_dir) and returns a DataFrame
  streaming  -- Structured Streaming versions of the ingest and rollup jobs
"""

__version__ = "0.1.0"
