"""Streaming jobs that update warehouse tables as files arrive.

Sessions can arrive weeks late and must not be dropped, so no job uses a watermark. Without one,
Spark's state store would grow without bound. Jobs therefore keep their state in date-partitioned
tables, and each micro-batch reads only the partitions it affects. Results do not depend on arrival
order, batch boundaries or restarts.
"""
