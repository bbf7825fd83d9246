"""Sales forecasting and customer order analytics on Spark."""

__version__ = "0.1.0"
