"""fleetlens: fleet health analytics on Spark.

Agents on every host report disk, inode, disk-state, memory-error and zombie
metrics once a minute.  This package turns those reports (topic records, stored
points and raw agent observations) into a clean time-series table, evaluates
threshold and absence rules over it, and produces audit, trend and streaming
views of the fleet.  Every job is a DataFrame plan; rows never pass through the
Python driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
