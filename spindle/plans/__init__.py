"""Named jobs over the input tables; each takes ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the Parquet inputs (``main_text``,
``lookup_text``, ``action_topic``, ``ioc_patterns``).
"""
