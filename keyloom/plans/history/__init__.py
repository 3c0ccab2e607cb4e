"""Jobs that reconstruct the change history that is lost when stores overwrite values."""
