"""Source-agnostic DataFrame transformations used to build jobs."""
