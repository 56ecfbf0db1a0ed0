"""eddy: batch and streaming analytics on Spark DataFrames.

The library turns raw inputs (text lines, delimited rosters, topic messages in
two formats, vehicle-count JSON, changelogs) into typed tables, windowed
totals, reports and exports. Everything is expressed with the DataFrame API so
that Catalyst plans it; the few operators Spark lacks (allowed lateness and
retraction changelogs) use Spark's public stateful streaming API.

Layout:

- ``functions``: column expressions (tokenising, strict integers, message
  parsing, report rendering).
- ``sources``: readers for tables, text, CSV, topics, JDBC, sequence files.
- ``sinks``: delimited text export.
- ``operators``: DataFrame-to-DataFrame transformations.
- ``streaming``: Structured Streaming jobs and the run helper.
- ``plans``: end-to-end jobs that take a Spark session and a data folder.
"""

__all__ = ["functions", "sources", "sinks", "operators", "streaming", "plans"]
