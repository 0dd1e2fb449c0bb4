"""sitelake: fleet-wide maintenance and audit jobs for CMS-backed content sites, on Spark.

Every site's database tables, upload manifests, CDN logs and settings are
DataFrames with a ``site`` column, so one Spark job covers the whole fleet.
"""

__version__ = "0.1.0"
