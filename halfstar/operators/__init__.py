"""DataFrame-to-DataFrame operators for preparing, splitting and profiling ratings."""
