"""Martwright turns raw trip, order and weather records into a layered warehouse on Spark."""

__version__ = "0.1.0"
