"""cardguard: card-payment fraud analytics on Spark.

Profiles wide, sparse transaction tables, splits them by time, cleans and
encodes their columns, prunes redundant features, trains and explains
boosted-tree models with MLlib, picks decision thresholds, and validates and
scores new requests in batch or as a stream.

Layout:
    sources    reading and writing tables, archives, lookups and logs
    functions  column expressions (time parts, mail domains, browsers, ...)
    operators  DataFrame operators and fitted encoders
    plans      the named jobs, each a function of (spark, data_dir)
    streaming  the request jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
