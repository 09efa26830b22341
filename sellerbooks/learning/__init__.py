"""Models fitted on archived reports using distributed aggregations."""
