"""Map-based questions: stations, proximity, hotspots and linked cases."""
