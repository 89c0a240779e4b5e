"""Statistical models that are fitted on Spark and defined by a small set of parameters.

Each model is stored as a small table and applied as a column expression, so scoring needs no
Python on the executors and no model file.
"""
