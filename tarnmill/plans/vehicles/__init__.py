"""Vehicle inventory: dealer stock file ingestion and VIN decoding with lookup tables."""
