"""Ready-made jobs over a folder of message tables.

Every function takes ``(spark, folder)`` and returns a DataFrame. The batch
jobs live in ``batch`` (decoding, dedup, attribution, reports), data
quality and offset audits in ``audits``, and the jobs that run Structured
Streaming queries over the folder in ``streams``.
"""
