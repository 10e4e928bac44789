"""Logical plans that transform raw rows into the ``game``, ``linescore`` and ``runner_play`` tables."""
