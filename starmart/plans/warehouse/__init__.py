"""The star schema: dimensions, the incident fact and the jobs that load them."""
