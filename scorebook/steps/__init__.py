"""Individual load and report steps, for tracing an unexpected result back to its source records."""
