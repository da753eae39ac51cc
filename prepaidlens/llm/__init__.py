"""Text and vector operators for preparing language-model training data.

Each module holds one operator with a general interface and a job function
``(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
"""
