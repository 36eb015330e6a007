"""Iterative algorithms on the contact graph and the spatial neighbour graph."""
