"""Reports over readings and messages.

Functions that take deduplicated readings expect one row per sensor and timestamp, as returned by
``roomtide.operators.curation.deduplicate_readings``. A ``readings`` argument may contain duplicates.
"""
