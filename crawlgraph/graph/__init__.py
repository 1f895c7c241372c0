"""Algorithms on the page and host graphs, implemented as DataFrame joins and aggregations."""
