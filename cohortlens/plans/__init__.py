"""Whole analyses and named jobs over a folder of tables."""
