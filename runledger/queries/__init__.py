"""Predefined queries over a snapshot directory. Each takes ``(spark, data_dir)``.

The snapshot is never modified: queries that write data use a new scratch directory.
"""
