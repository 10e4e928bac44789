"""Jobs that load the three tables into a target and keep them up to date."""
