"""Order analytics for a web shop on Apache Spark.

Order requests are converted to events and stored in a versioned order log. The log feeds rollups,
reports and audits that correctly handle deletes, duplicates and late-arriving data.
"""

__version__ = "0.1.0"
