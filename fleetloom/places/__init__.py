"""Geospatial fleet analytics: grid cells, hubs, areas, routes and encounters."""
