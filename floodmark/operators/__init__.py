"""Table operators that take DataFrames and return a DataFrame.

Operators do not write named tables. Those that iterate or reuse an intermediate result
materialize it in the session's shared scratch directory first.
"""
