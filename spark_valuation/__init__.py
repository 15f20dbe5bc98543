"""Home-sale analytics and price modelling on Apache Spark."""

__version__ = "0.1.0"
