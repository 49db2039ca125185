"""wearline: equipment-telemetry analytics on Spark.

Per-unit sensor histories are cleaned, checked, turned into ordered-window
features and remaining-life labels, split by unit, scored with two-headed
Spark ML models, evaluated with exact metrics, watched for data drift and
turned into gated alerts, in batch and with Structured Streaming.

Every operator takes and returns DataFrames and is written with built-in
Spark expressions wherever they exist.
"""

__version__ = "0.1.0"
