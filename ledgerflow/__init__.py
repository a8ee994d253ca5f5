"""ledgerflow: ingest and analyse blockchain ledger exports with PySpark.

The package reads typed exports, raw CSV lines and topic messages of a ledger
(transactions and blocks), moves them between topics and serving tables with
Structured Streaming, and computes cost, block, address and data-quality
metrics with built-in DataFrame operations.
"""

__version__ = "0.1.0"
