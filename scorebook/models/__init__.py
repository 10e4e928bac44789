"""Statistical models of games and runners. Per-team and per-runner model state is kept in DataFrames."""
