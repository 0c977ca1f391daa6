"""Ready-made jobs over stored tables; each takes a session and a table folder."""
