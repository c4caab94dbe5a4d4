"""Jobs that clean up the song catalogue and link plays to it."""
