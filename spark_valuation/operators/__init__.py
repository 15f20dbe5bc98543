"""DataFrame operators: profiling, cleaning, splitting, spatial matching, encoding and scoring."""
