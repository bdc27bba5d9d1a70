"""geoflux: geomagnetic observatory time-series analytics on Spark.

Calibrates variometer samples, despikes and resamples them, selects quiet
days, fits the linear quiet-day model and the regular daily curve (SR),
computes K and local disturbance indices for many stations at once, exports
the products and turns saved space-weather feeds into tables.
"""

__all__ = ["session", "tables"]
