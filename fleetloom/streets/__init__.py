"""Street network inference from vehicle tracks, and distances along that network."""
