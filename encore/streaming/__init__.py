"""Continuous forms of the jobs on Structured Streaming.

Every query has its own checkpoint folder and can be stopped and started
again from it. Changelog outputs are written per micro-batch by
``foreachBatch`` into a folder named after the batch id, overwritten on
replay, so a restarted query never writes a batch twice.
"""
