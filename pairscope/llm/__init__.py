"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Row-level operators append their results as columns,
overwriting input columns of the same name and passing the rest through. Duplicate rows get equal
results, and empty input produces empty output. Nothing else in the library imports this package.
"""
