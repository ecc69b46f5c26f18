"""Additional analyses of the city data behind the state reports."""
