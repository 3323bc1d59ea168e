"""starmart: a Spark-native star-schema warehouse for police incident records.

The package turns four raw feeds (crime reports, arrests, victims and police
stations) into seven dimensions and one incident fact, and answers the
reporting, data-quality, spatial, streaming and modelling questions a crime
analytics team asks of them.  Everything is expressed with the DataFrame API so
Catalyst plans it and the same code runs on a laptop or a large cluster.

Layout:
  functions/  column expressions (parsing, calendar, text, geometry)
  sources/    typed readers and writers (parquet, CSV, catalog, staging)
  operators/  reusable DataFrame operators (keys, joins, versions, graphs, grids)
  plans/      the warehouse and every job built on it
  streaming/  Structured Streaming jobs over the crime feed
"""

__version__ = "0.1.0"
