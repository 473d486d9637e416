"""Find, explain and back-test traffic bursts in web access logs with Apache Spark."""

__version__ = "0.1.0"
