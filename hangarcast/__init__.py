"""Predict unscheduled aircraft maintenance from usage and sensor data with Spark.

Subpackages, from the lowest layer to the highest:

- ``functions``: column expressions.
- ``sources``: schemas, readers and job output tables.
- ``models``: decision tree training and inference with saved models.
- ``operators``: DataFrame transformations that implement the business logic.
- ``jobs`` and ``streaming``: entry points that write their results to an output directory.
- ``plans``: named queries over a directory of input tables.
"""
