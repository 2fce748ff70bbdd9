"""Jobs that compose sources, operators and sinks, and the per-query
entry points that run them over a folder of stored tables."""
