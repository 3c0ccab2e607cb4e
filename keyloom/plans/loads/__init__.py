"""Jobs that load the reverse index and the profile table from the daily feeds and history tables."""
