SELECT userId AS user_id, upgrade.instant AS upgraded_at, play.instant AS played_at,
       play.artist, play.song
FROM log AS upgrade JOIN user_plays AS play USING (userId)
WHERE upgrade.page = 'Submit Upgrade' AND upgrade.ts - play.ts BETWEEN 0 AND 3600000
