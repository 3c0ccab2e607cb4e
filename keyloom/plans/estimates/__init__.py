"""Jobs that use sketches and summary statistics to size the stores and avoid unnecessary reads."""
