"""wayfare: public-transport analytics as composable Spark DataFrame jobs.

The package cleans fare-card, bus, gate, section and device feeds, matches bus
taps to stops, reconstructs trips and transfers, infers home and work
stations, measures ridership and peaks, forecasts holiday demand, audits feed
quality and summarises watch-list alerts and their reviews.

Layout:

* ``sources``   - typed readers for the raw tables and delimited exports, and sinks.
* ``functions`` - column expressions: time parsing, plates, fields, distances,
                  and a skew-safe neighbour lookup for ordered sequences.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - named jobs that read tables from a folder and return results.
* ``streaming`` - incremental versions of three counting jobs.
"""

__version__ = "0.1.0"
