"""Structured Streaming jobs that incrementally update tables as feed data arrives.

Each job consumes the Parquet files that land in ``<location>/<table>.parquet``. By default it processes all
available data and returns the resulting table. Rerunning it with the same ``output`` processes only new data.
See :class:`hirelake.streaming.runner.Pace` to run a job indefinitely.

No job sets a watermark, because feeds arrive weeks out of order and a watermark would drop the late rows. State
is therefore unbounded, so :func:`hirelake.session.build_session` stores it in RocksDB instead of on the heap.
"""
