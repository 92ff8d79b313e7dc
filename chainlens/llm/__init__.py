"""Operators that prepare text for training language models: each takes DataFrames and returns DataFrames."""
