"""Team, half-inning, at-bat and baserunning analytics over the ``game``, ``linescore`` and ``runner_play`` tables."""
