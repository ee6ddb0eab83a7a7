"""A daily weather warehouse and temperature forecaster for many stations, built on Apache Spark."""

from frostline.settings import Boosting, Settings

__all__ = ["Boosting", "Settings"]
