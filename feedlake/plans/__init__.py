"""End-to-end jobs over a folder of input tables (``root/NAME.parquet``).

Each public function takes ``(spark, root)`` and returns the job's result as a
DataFrame; jobs that write outputs write them below a fresh run folder under
the shared checkpoint folder and return what they wrote, read back.
"""
