"""Label, explain and forecast shocks in many financial time series with Spark."""

__version__ = "0.1.0"
