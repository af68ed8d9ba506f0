"""Operating periods and duty sessions, and the distance driven in them."""
