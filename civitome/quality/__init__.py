"""Input data quality: typed loads with quarantine, data profiling and consistency checks."""
