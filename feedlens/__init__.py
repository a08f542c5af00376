"""feedlens: product-experiment analytics on large social-feed action logs, on Spark.

The library turns a raw feed action log into per-user and daily engagement metrics,
checks experiment splits with resampled A/A Welch t-tests run as one distributed job,
and estimates the effect of a campaign on many daily metric series at once against a
counterfactual local-level forecast.

Layout:
    sources    declared schemas and readers for the input tables, parameterised SQL
    functions  column expressions (action normalisation, rounding, hashing, t and normal tails)
    operators  DataFrame -> DataFrame building blocks (metrics, tests, sampling, model)
    plans      jobs that read a folder of tables and run a whole analysis
    streaming  Structured Streaming versions of the ingestion and monitoring jobs
"""

__version__ = "0.1.0"
