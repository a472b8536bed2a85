"""crossgrowth: year-over-year cross-selling growth analytics on Spark.

The package computes a sales-growth report with composable DataFrame operators:
fiscal-calendar periods, comparison-week windows, rep attribution from ranked
sources, per-cluster unit totals, rep qualification and the shared growth
report, plus input checks, loaders, incremental and streaming maintenance.
"""

__version__ = "0.1.0"
