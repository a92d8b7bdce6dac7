"""Job entry points.

Each job takes a SparkSession and ``source`` - a folder holding
``<table>.parquet`` for the four inputs, or ``catalog:<database>`` - plus
keyword parameters with the documented defaults, and returns a DataFrame.
Jobs that publish data also write it and return what they wrote, read back.
"""
