"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and the names of the columns it needs. Unless documented otherwise,
null text is treated as empty, empty input produces an empty result, and output columns overwrite
input columns of the same name. Nothing else in the library imports this package.
"""
