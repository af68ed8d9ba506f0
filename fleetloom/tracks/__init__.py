"""Vehicle tracks: positions, legs, trips, stops and track cleaning."""
