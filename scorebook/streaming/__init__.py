"""Tables maintained incrementally with Structured Streaming from data that may arrive out of order.

Corrections can arrive months late and must still be applied, so no watermark could safely evict a game's state.
State is therefore stored in warehouse tables rather than on executors. These tables are partitioned by snapshot date,
and a micro-batch reads and rewrites only the partitions of the games it affects.
"""
