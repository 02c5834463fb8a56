"""The five business reports and their intermediate stages.

Each takes a star schema and an as-of date, which defaults to today. Lookback windows start a fixed
interval before that date and have no upper bound, so their first and last months may be partial.
"""
