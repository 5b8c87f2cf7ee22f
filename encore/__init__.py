"""encore: listening-history analytics on Spark.

Flatten landed "recently played" responses into a de-duplicated play history,
rank every listener's top artists and songs per week, and turn those rankings
into stored JSON recaps and ready-to-send messages. Every job is a DataFrame
plan; nothing passes whole through the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schemas", "session"]
