"""Clickstream and e-commerce analytics for an online shop, built on Spark DataFrames.

``clickcart.sources`` reads and ingests the shop tables, ``clickcart.functions`` holds column
helpers and the shop's channel rules, ``clickcart.operators`` the reusable session and page
steps, ``clickcart.plans`` the reports, and ``clickcart.streaming`` the live jobs.
``clickcart.jobs`` runs any report from a folder of tables.
"""

__version__ = "0.1.0"
