"""Game event pipeline: log ingestion, geolocation, local times, sessionization and a dashboard."""
