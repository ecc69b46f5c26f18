"""The regional job: clean the city data, aggregate it by state and build nine state rankings."""
