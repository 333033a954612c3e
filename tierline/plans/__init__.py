"""End-to-end jobs and the named queries built from them.

Every query function takes ``(spark, root)`` where ``root`` is the folder that
holds the lakehouse's input tables as ``<name>.parquet``, and returns a lazy
DataFrame.  Jobs that store layers take an explicit output folder as well.
"""
