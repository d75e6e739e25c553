"""shoplens: retail sales analytics as composable Spark DataFrame jobs.

The library audits and repairs a web shop's star schema (order lines, shoppers,
catalog, day calendar, monthly budget), flattens it into one sales table and
computes the dashboard's KPIs, customer and product analyses, RFM segments,
fulfilment metrics, budget variance and trends.

Layout:

- ``sources``: typed loading of the five input tables and table writes.
- ``functions``: column helpers (sentinel tests, repairs, shares, truncating
  means) and distributed exact and approximate percentiles.
- ``operators``: lazy DataFrame -> DataFrame analyses, one module per area.
- ``plans``: jobs that read the tables, run operators and store results.
- ``streaming``: incremental and streaming loads of arriving order lines.
"""

from shoplens.session import build_session, run_folder

__all__ = ["build_session", "run_folder"]
