"""Named jobs over a folder of input tables.

Each job is a function ``(spark, tables) -> DataFrame`` where ``tables`` is
the folder holding the input Parquet tables.  Jobs that write collections
put them below the session's shared work folder and return what they wrote.
"""
