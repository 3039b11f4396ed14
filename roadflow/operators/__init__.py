"""DataFrame-to-DataFrame transformations.

Operators do not read or publish tables. Most are lazy; those that iterate or reuse an intermediate
result evaluate it eagerly and materialize it through :mod:`roadflow.scratch`.
"""
