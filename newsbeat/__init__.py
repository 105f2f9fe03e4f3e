"""Find news articles relevant to a topic in archives and live feeds with Apache Spark."""

from newsbeat.months import MonthRange
from newsbeat.topic import DEFAULT_TOPIC, Topic

__all__ = ["DEFAULT_TOPIC", "MonthRange", "Topic"]
