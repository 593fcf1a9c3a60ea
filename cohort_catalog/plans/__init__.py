"""Logical plans that transform the nine source tables into the twelve catalogue tables."""
