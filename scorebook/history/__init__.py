"""Game change history across snapshots, and name history for teams, venues and runners."""
