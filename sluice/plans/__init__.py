"""End-to-end jobs over the stream workload's tables.

Each job takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns its result as a DataFrame. Jobs with side effects
(files, databases, topics) write under the session's checkpoint folder and
return what they wrote, read back.
"""
