"""Training-data operators: classifiers, language-model scores, deduplication,
tokenisation, packing and licence scans over large document tables.

Every module holds one operator with a general interface and a function of
``(spark, folder)`` that applies it to the whole table it is meant for.
"""
