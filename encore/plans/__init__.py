"""End-to-end jobs. Each query is callable as ``job(spark, source_dir)``.

``source_dir`` holds one parquet table per topic, named after the topic
(``rating_records``, ``attribute_records``, ``genre_records``,
``detail_records``). Table-level forms take DataFrames instead.
"""
