"""tremorwatch: early warning of induced seismicity from well telemetry, on Spark.

The package turns raw sensor telemetry and a seismic event catalogue into
cleaned reading tables, rolling and daily features, labelled training samples,
percentile alert rules, random-forest risk models and traffic-light alerts.
Every job is a function from DataFrames to DataFrames; the ``plans`` package
wires them to tables on disk.
"""

__version__ = "0.1.0"
