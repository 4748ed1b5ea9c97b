"""starmart: a PySpark arrivals warehouse.

Reusable DataFrame operators (ingest, profiling, cleaning, dimensional
modelling, validation) and the traveller-arrivals star schema built from
them: one fact, four dimensions, quality checks and the reports that answer
how many people arrive, from where, and from what climate.

Layout:
    functions/  column expressions (SAS dates, missing-value tests, keys, casts)
    operators/  generic DataFrame -> DataFrame building blocks
    sources/    readers, writers and the SAS ingest data source
    plans/      the arrivals domain: cleaning, dimensions, fact, reports
    streaming/  Structured Streaming loads of the fact and running counts
    jobs/       runnable jobs taking (spark, input_root)
"""

__version__ = "0.1.0"
