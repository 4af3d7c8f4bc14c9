"""tallyloft: a Spark warehouse of regional quarterly statistics.

The library loads four raw inputs (a world list of places, wide birth-count
sheets, long weekly-earnings returns and a directory of early-childhood
services) into a small validated star schema, and reports birth growth, wage
growth, facilities against population and licensed-place coverage, to find
promising places for a new early-childhood service.

Every job is a function from DataFrames (or a folder of Parquet tables) to a
DataFrame, planned by Catalyst and run by Spark executors.

Sub-packages:

* ``functions``  column expressions (strict integers, exact rounding, labels)
* ``sources``    readers of the raw tables and delimited files, table sinks
* ``operators``  reusable transforms: reshaping, key lookups, dimensions,
  integrity checks, growth windows
* ``plans``      the jobs: loads, quarantines, checks and reports
* ``streaming``  continuous loads of birth sheets and wage returns
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
