"""Structured Streaming jobs over usage files landing in a folder.

Every job reads new Parquet files with the declared usage schema, runs until
the files present have been consumed (``availableNow``) or continuously, and
keeps its progress in a checkpoint folder so a restart neither loses nor
repeats rows.
"""
