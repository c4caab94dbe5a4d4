"""Analytics reports on music popularity, listening trends and co-listening."""
