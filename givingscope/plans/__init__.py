"""Named jobs over a folder of landed input tables.

Every job function takes ``(spark, source_dir)`` and returns a DataFrame; jobs that
produce a warehouse table or an export write it (under the session's warehouse folder)
and return the written result.
"""
