"""tickerbook: a Spark-native equity-research data engine.

Landed company pages, breakdown payloads, quote feeds, filings and macro feeds
are turned into typed tables (financial statements, prices, technical
indicators, corporate actions, macro series, a filing catalogue) and research
queries, for a whole market at once.  Every job takes and returns DataFrames;
writers persist them as Parquet tables with keyed merge rules.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
