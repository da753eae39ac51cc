"""Prepaid subscriber behaviour analytics on Spark.

The package turns raw recharge, voice, data, balance and subscriber feeds into
study cohorts, bonus-recharge baskets and monthly KPI tables, mines frequently
co-purchased recharge amounts, profiles every bonus combination, and segments
subscribers with k-means. Every step is a DataFrame -> DataFrame operator so
that Catalyst plans the whole flow.

Layout:
  sources/    reading the feeds, typed ingestion with quarantine, sinks
  functions/  column expressions (keys, dates, amounts) and reusable aggregates
  operators/  the analysis operators (cohort, baskets, KPIs, profiles, ...)
  plans/      end-to-end jobs taking (spark, tables_dir)
  streaming/  Structured Streaming versions of the ingest and running totals
"""

__version__ = "0.1.0"
