"""crosstally: reconcile and monitor marketing conversion data with Spark.

Three systems report the same deals: a CRM export, a web-analytics service
and an ad platform. The jobs in this package compare them per site and day,
build the analytics conversion report from raw hits, and raise alerts when
the sources disagree or a feed's volume drops. Every job is a chain of
DataFrame transformations; reads and writes happen only at the edges.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
