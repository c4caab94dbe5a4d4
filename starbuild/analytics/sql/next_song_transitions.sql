SELECT this.artist, this.song,
       row_number() OVER (track ORDER BY count(*) DESC, later.artist, later.song)::INT AS position,
       later.artist AS next_artist, later.song AS next_song,
       count(*) AS n_transitions, count(*) / sum(count(*)) OVER track AS probability
FROM session_tracks AS this
JOIN session_tracks AS later
    ON later.sessionId = this.sessionId AND later.itemInSession = this.itemInSession + 1
GROUP BY this.artist, this.song, later.artist, later.song
WINDOW track AS (PARTITION BY this.artist, this.song)
QUALIFY position <= 3
