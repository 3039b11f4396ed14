"""Road-traffic analytics on Spark: from raw sensor messages to a lake, KPIs, alerts and forecasts."""

__version__ = "0.1.0"
