"""larder: a Spark-native warehouse for a grocery delivery service.

The library turns a wide export feed of order rows into seven normalised
core tables (users, couriers, shops, catalog, order headers, courier
assignments and order lines), merges new export files onto an existing
state in path order, checks the integrity of the result and builds the
reporting marts and analyses on top of it.

Every operator is a function from DataFrames (or Columns) to a DataFrame
(or Column) made of built-in Spark expressions, so Catalyst sees one
declarative plan.  Input and output sit at the edges, in ``larder.sources``.

Sub-packages:

``functions``  scalar Column expressions (address splitting, money, time)
``operators``  table operators (ordering, normalisation, merges, checks)
``plans``      whole jobs: the load, the marts and the analyses over them
``sources``    reading the feed and the core tables, publishing tables, JDBC
``streaming``  Structured Streaming versions of the load and the mart
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
