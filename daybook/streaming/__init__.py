"""Streaming jobs that incrementally update tables as source files arrive.

Late rows must never be dropped, so watermarks cannot be used to evict state. Instead, state is
stored in Parquet tables partitioned by month or key, independent of executor disks. Each
micro-batch shuffles and writes only the affected partitions. Every table records its last
committed batch and skips replays, which gives exactly-once results across restarts.
"""
