"""DataFrame -> DataFrame operators over sightings, series, models and requests."""
