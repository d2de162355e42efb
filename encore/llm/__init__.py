"""Text operations for preparing language-model training data.

Each module holds one operator: functions that take DataFrames of texts, and
a query of ``(spark, source_dir)`` over the ``documents`` or ``pages`` table.
"""
