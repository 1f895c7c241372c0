"""Slow, pure-Python reference implementations used to verify the Spark code."""
