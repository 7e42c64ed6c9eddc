"""Jobs that turn a raw text collection into training data for language models.

Every module holds one operator on DataFrames; :mod:`civitas.llm.jobs` has the
ready-made jobs of ``(spark, tables_dir)``.  Nothing else in the library
depends on this package.
"""
