"""Spark-native site fusion and gap filling for coastal sediment-carbon data.

The package turns raw survey records, sediment samples, habitat and seabed
polygons, station telemetry and gridded sea-surface fields into one validated
table of sites, and estimates the carbon density of sites nobody measured.
Every operator is a plain ``DataFrame -> DataFrame`` function built on Spark
SQL and MLlib, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["contract", "functions", "sources", "operators", "plans", "streaming"]
