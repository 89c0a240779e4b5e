"""Customer analytics for an online shop, built on PySpark.

``functions``  column expressions for scores, monetary amounts, labels and parsing
``operators``  DataFrame transformations
``models``     clustering, prediction, lifetime value and budget models
``sources``    schemas, readers, persisted tables and the shared scratch directory
``plans``      batch jobs and reports, each a function of ``(spark, data_dir)``
``streaming``  jobs that incrementally update persisted tables as input arrives
``llm``        an optional, separate subpackage that prepares text as training data
"""

__version__ = "0.2.0"
