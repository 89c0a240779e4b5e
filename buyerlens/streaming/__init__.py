"""Streaming jobs that incrementally update tables as files arrive in an input table's folder.

The jobs use no watermarks, because inputs can be arbitrarily late and late rows must not be
dropped. State is kept in Spark's state store when a single streaming aggregation can express it,
and otherwise in the table that each micro-batch is merged into.
"""
