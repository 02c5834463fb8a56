"""Additional analytics on visitors, channels, products and pages.

Unless noted otherwise, functions take the flattened output of ``operators.flatten.session_rows``.
"""
