"""The six standard reports on wins, comebacks and base running."""
