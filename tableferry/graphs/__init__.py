"""Graph algorithms for references between tables or between the rows of one table.

A graph is a DataFrame of edges with the bigint columns ``src`` and ``dst``, where ``src`` references
``dst``. Every iteration is checkpointed to shared storage, so results survive executor loss.
"""
