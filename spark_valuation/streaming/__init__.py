"""Incremental jobs built on Structured Streaming.

Each run processes the files that have arrived since the previous run with the same `output_dir`, and then
stops. No watermarks are used: a sale may be exported years after it closed, and late data must still be counted.
"""
