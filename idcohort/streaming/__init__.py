"""Structured Streaming versions of the jobs, reading from a file source.

Events can arrive weeks late and must not be dropped, so there is no watermark. Without one,
Spark's state store would grow without bound. Job state is kept in Parquet instead, and each
micro-batch reads only the part it needs.

Every job can be stopped at any time and restarted with the same paths without losing or
duplicating rows. Its checkpoint directory and output must stay in sync: always reset both together.
"""
