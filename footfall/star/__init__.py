"""The star schema: dimension and fact tables derived from the session export."""
