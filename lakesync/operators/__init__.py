"""DataFrame transformations. Operators never modify a stored table.

Merges, syncs and comparisons are lazy and only build a query plan. Operators that must first detect
hot keys, traverse links or fit a model trigger Spark jobs when called.

Column names that begin with an underscore are reserved for internal use by the operators.
"""
