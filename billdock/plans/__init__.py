"""Jobs that modify the warehouse: the import, its steps, and corrections to stored data.

Functions that take a `Transaction` write through it and leave committing to the caller, so they can be
combined into a single atomic change.
"""
