"""Preparing training text at scale: filtering, de-duplication, mixing, encoding and search.

Every operator takes DataFrames and returns DataFrames; numeric work on texts
runs on executors in Arrow batches.  Nothing outside this subpackage imports it.
"""
