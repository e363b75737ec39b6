"""keyledger: keyed shop event logs, reduced and analysed with Spark.

The library turns log-shaped tables (key, value, topic, partition, offset,
timestamp) into typed orders, user profiles and item listings, and computes
sales totals, sliding-window rankings and word counts over them. Every
function takes and returns DataFrames; nothing is collected to the driver.
"""

__all__ = ["session", "schemas"]
