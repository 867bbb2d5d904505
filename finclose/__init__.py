"""Financial period-close analytics on PySpark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame transformations,
``sources`` handles I/O, and ``plans`` and ``streaming`` compose these into runnable jobs.
"""
