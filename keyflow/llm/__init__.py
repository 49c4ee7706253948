"""Operators for preparing large text corpora, and the queries that apply them to whole tables.

Nothing else in keyflow imports this subpackage.  Each module holds one
operator; ``queries`` holds one function ``(spark, tables_dir)`` for each.
"""
