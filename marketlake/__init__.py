"""Spark-native store and analytics for decentralised-exchange market data.

The package validates and flattens landed JSON responses (markets, order books,
candles), keeps them in keyed Parquet tables written in batch or through
Structured Streaming, values volumes in US dollars with an as-of join against
daily asset prices and reports daily volume per market.

Sub-packages:

* ``functions``  - column expressions (units, times, symbols, JSON checks).
* ``sources``    - table and payload readers, the Parquet store, vendor metrics.
* ``operators``  - DataFrame-to-DataFrame building blocks (parsing, levels,
  as-of join, keyed writes).
* ``plans``      - user-facing jobs and reports over a folder of tables.
* ``streaming``  - the micro-batch ingest over a landing folder.
"""

__version__ = "0.1.0"
