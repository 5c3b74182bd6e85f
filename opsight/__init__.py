"""opsight: IT-operations analytics on Spark.

Server telemetry becomes gap-filled series, rolling features, anomaly and
failure-risk scores, drift alerts and a prioritised maintenance schedule;
support tickets become normalised text, predicted categories, ranked
knowledge-base solutions and routing decisions.  Every capability is a
DataFrame -> DataFrame (or Column -> Column) function so it composes with
``DataFrame.transform`` and leaves physical planning to Catalyst.
"""

__version__ = "0.1.0"
