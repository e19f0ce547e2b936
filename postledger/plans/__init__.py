"""Batch jobs and reports, grouped by subject.

Each module has two layers. The core functions come first and take DataFrames and paths. The entry
points come last: they take ``(spark, data_dir)``, read the standard tables from that directory and
return the result. Any output goes to a new directory in the shared workspace, never ``data_dir``.
"""
