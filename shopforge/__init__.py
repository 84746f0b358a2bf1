"""shopforge: DataFrame-in, DataFrame-out jobs for a web shop's clickstream, order and stock data.

The library cleans and publishes tracker events, order lines and stock receipts, derives sessions and
visitor lifecycles from them, and draws synthetic attributes (locations, profiles, identities, paths,
fulfilment dates) with keyed hash draws, so every result is the same for the same seed however the data
is partitioned.

Modules:

* ``functions``  - column expressions: keyed draws, calendar tags, URI parsing, skew-safe running windows.
* ``sources``    - readers and writers of the raw and published tables.
* ``operators``  - table-level operators (cleaning, sessions, enrichment, orders, time series, paths).
* ``plans``      - jobs that read a folder of tables and return one result DataFrame each.
* ``streaming``  - Structured Streaming versions of the event jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "rules", "session"]
