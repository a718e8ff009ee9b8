"""Point-of-sale (POS) analytics on PySpark, from POS exports to reports and forecasts."""

__version__ = "0.1.0"
