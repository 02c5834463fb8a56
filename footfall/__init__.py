"""An e-commerce analytics warehouse on Spark: catalogue snapshots, a star schema and reports."""

__version__ = "0.1.0"
