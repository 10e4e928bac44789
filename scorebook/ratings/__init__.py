"""Team strength ratings and the leagues within which they are comparable."""
