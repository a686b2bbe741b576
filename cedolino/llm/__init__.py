"""Jobs that prepare a text corpus for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``)
and a job ``(spark, tables) -> DataFrame`` that applies it to the whole table.
"""
