"""holdwise: share-ownership analytics and company-news jobs on Apache Spark.

The package turns monthly ownership snapshots into totals, shares, changes and
reports for every listed code at once, matches news items to companies, extracts
article text from fetched pages and keeps a de-duplicated news store.  Every job
is a lazy DataFrame plan; Python runs only where Spark has no parser (HTML, XML).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
