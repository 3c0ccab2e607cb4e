"""Data quality reports for the feeds, history tables and stores."""
