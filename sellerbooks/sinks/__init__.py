"""Writers for published results."""
