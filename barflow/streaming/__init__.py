"""Structured Streaming jobs.

Market data can be corrected days or months later, and these jobs must never drop late data. That rules out
watermarks, and without one Spark's state store would retain every ID ever seen on the executors. The jobs keep their
state in Parquet tables instead, and each micro-batch reads only the time partitions it affects.

Every batch handler is idempotent, so the jobs are safe to restart from their checkpoint or to replay from the
beginning.
"""
