"""End-to-end jobs that a scheduler calls: load, build, merge and report."""
