"""fleetpulse: vehicle speed monitoring on Apache Spark.

GPS position reports ("pings") come in as typed tables, CSV files or JSON topic
messages.  The library keeps one clean ping per vehicle and GPS time, measures
every segment between consecutive pings, keeps each vehicle's cumulative moving
average (CMA) of segment speed, and raises a periodic alert for every vehicle
whose CMA is at or above a limit.  Everything is a DataFrame-to-DataFrame
function, so the same operators serve batch history, incremental reruns and
Structured Streaming.
"""

from fleetpulse.config import MonitorConfig

__all__ = ["MonitorConfig"]
