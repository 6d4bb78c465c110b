"""Constraint-checked loading and reporting for the pizza factory tables."""
