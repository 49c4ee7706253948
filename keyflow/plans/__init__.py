"""Whole queries over a folder of landed tables.

Every function here takes ``(spark, tables_dir)`` plus optional parameters,
reads the tables it needs with explicit projections, and returns a
DataFrame.  Jobs that must leave tables behind write them under a fresh run
folder in the session's checkpoint folder and return what they wrote.
"""
