"""Reusable DataFrame -> DataFrame steps: cleaning, deduplication, time series, statistics, joins."""
