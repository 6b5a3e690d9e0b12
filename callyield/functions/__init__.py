"""Reusable column expressions that take Columns and return a Column."""
