"""Jobs: each reads the tables of a data folder and runs one operator chain end to end.

A job takes ``(spark, data_dir)`` and returns a lazy DataFrame; jobs that store tables,
landing files or streaming state write them below the session's checkpoint folder.
"""
