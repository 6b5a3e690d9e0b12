"""Rerunnable batch jobs that chain sources and operators and write their outputs."""
