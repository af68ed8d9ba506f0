"""The star schema: staging, dimensions, the event fact table, data tests and marts."""
