"""DataFrame operators: stations, cities, recommendations and tiers."""
