SELECT CASE WHEN year > 0 THEN year // 10 * 10 END AS decade, level,
       sum(weight) AS plays, count(DISTINCT song_id) AS n_songs,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY level) AS share
FROM plays
JOIN (SELECT *, 1 / count(*) OVER (PARTITION BY title) AS weight FROM songs) ON song = title
GROUP BY decade, level
