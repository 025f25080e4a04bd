"""orebody: search documents and event ingestion for listed resource companies, on Spark.

The package turns whole-table snapshots about listed mining companies (companies, market data,
projects, quarterly financial reports, capital raises, directors, shareholders, opening market
caps) into denormalised, search-ready datasets, and decodes JSON event messages into flat rows.

Layout:

- ``functions``: column expressions (list splitting, spending, period tests, JSON decoding).
- ``operators``: table operators parameterised by column names (normalisation, filters,
  one-row-per-key lookups, outer-join enrichment, set roll-ups, sorting).
- ``sources``: table reads (Parquet, JDBC) and sinks (search-index overwrite and fan-out, JDBC append).
- ``plans``: the lookups, the financial snapshot and the batch jobs built from the operators.
- ``streaming``: the event decode / quarantine / append flow for Structured Streaming.
- ``jobs``: one function per published dataset, taking ``(spark, base_path)``.

Every transformation is a Spark plan built from built-in functions; nothing but row counts is collected
to the driver.
"""

__version__ = "0.1.0"
