"""Reports over the star schema and over the raw feeds."""
