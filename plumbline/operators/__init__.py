"""Generic, table-agnostic DataFrame operators.

All operators assume the input may be heavily skewed by a single key or by duplicates of a single
row. Column names starting with an underscore are reserved for temporary columns.
"""
