"""Jobs and ready-to-run reports over a data folder.

Each function takes a ``SparkSession`` and the folder holding the tables
(``view_events``, ``view_log_lines``, ``metrics_store``, ``quality_rules``)
and returns a ``DataFrame``.  Jobs that store tables write them under the
shared work folder (``spark.checkpoint.dir``) and return what they stored,
read back.
"""
