"""tillroll: retail sales cleaning and analytics on Spark.

Raw customer, product and sales-line extracts land as text. tillroll validates
and normalizes them, removes duplicates and orphaned lines while recording why
each row was rejected, stores the clean star schema as Parquet with keyed
upserts and dated snapshots, and computes revenue, segment and data-quality
reports with built-in DataFrame operations.

Layout:
    functions/  column expressions for each cleaning rule
    sources/    readers for landed extracts (Parquet tables, headed CSV)
    operators/  DataFrame -> DataFrame transformations (cleaning, integrity,
                revenue, quality, versioning, sketches, models)
    sinks/      table writers: replace, upsert, create-once, snapshots, exports
    plans/      whole jobs over a landing folder (batch run, daily run, replays)
    streaming/  Structured Streaming versions of the cleaning and revenue jobs
"""

__version__ = "0.1.0"
