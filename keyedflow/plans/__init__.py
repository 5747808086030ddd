"""End-to-end jobs over the topic dumps.

Each job is a function ``(spark, root, ...) -> DataFrame`` where ``root`` is a folder
holding ``<table>.parquet`` dumps. Jobs that must also write outputs have a
companion ``*_job`` function taking an output folder.
"""
