-- Each source row as one minimally quoted CSV record, trimmed.
SELECT id, regexp_replace(concat_ws(',',
    CASE WHEN id IS NULL THEN '' WHEN regexp_matches(id, '[,"\r\n]') THEN '"' || replace(id, '"', '""') || '"' ELSE id END,
    CASE WHEN artist_name IS NULL THEN '' WHEN regexp_matches(artist_name, '[,"\r\n]') THEN '"' || replace(artist_name, '"', '""') || '"' ELSE artist_name END,
    CASE WHEN track_name IS NULL THEN '' WHEN regexp_matches(track_name, '[,"\r\n]') THEN '"' || replace(track_name, '"', '""') || '"' ELSE track_name END,
    CASE WHEN track_id IS NULL THEN '' WHEN regexp_matches(track_id, '[,"\r\n]') THEN '"' || replace(track_id, '"', '""') || '"' ELSE track_id END,
    CASE WHEN popularity IS NULL THEN '' WHEN regexp_matches(popularity, '[,"\r\n]') THEN '"' || replace(popularity, '"', '""') || '"' ELSE popularity END,
    CASE WHEN year IS NULL THEN '' WHEN regexp_matches(year, '[,"\r\n]') THEN '"' || replace(year, '"', '""') || '"' ELSE year END,
    CASE WHEN genre IS NULL THEN '' WHEN regexp_matches(genre, '[,"\r\n]') THEN '"' || replace(genre, '"', '""') || '"' ELSE genre END,
    CASE WHEN danceability IS NULL THEN '' WHEN regexp_matches(danceability, '[,"\r\n]') THEN '"' || replace(danceability, '"', '""') || '"' ELSE danceability END,
    CASE WHEN energy IS NULL THEN '' WHEN regexp_matches(energy, '[,"\r\n]') THEN '"' || replace(energy, '"', '""') || '"' ELSE energy END,
    CASE WHEN key IS NULL THEN '' WHEN regexp_matches(key, '[,"\r\n]') THEN '"' || replace(key, '"', '""') || '"' ELSE key END,
    CASE WHEN loudness IS NULL THEN '' WHEN regexp_matches(loudness, '[,"\r\n]') THEN '"' || replace(loudness, '"', '""') || '"' ELSE loudness END,
    CASE WHEN mode IS NULL THEN '' WHEN regexp_matches(mode, '[,"\r\n]') THEN '"' || replace(mode, '"', '""') || '"' ELSE mode END,
    CASE WHEN speechiness IS NULL THEN '' WHEN regexp_matches(speechiness, '[,"\r\n]') THEN '"' || replace(speechiness, '"', '""') || '"' ELSE speechiness END,
    CASE WHEN acousticness IS NULL THEN '' WHEN regexp_matches(acousticness, '[,"\r\n]') THEN '"' || replace(acousticness, '"', '""') || '"' ELSE acousticness END,
    CASE WHEN instrumentalness IS NULL THEN '' WHEN regexp_matches(instrumentalness, '[,"\r\n]') THEN '"' || replace(instrumentalness, '"', '""') || '"' ELSE instrumentalness END,
    CASE WHEN liveness IS NULL THEN '' WHEN regexp_matches(liveness, '[,"\r\n]') THEN '"' || replace(liveness, '"', '""') || '"' ELSE liveness END,
    CASE WHEN valence IS NULL THEN '' WHEN regexp_matches(valence, '[,"\r\n]') THEN '"' || replace(valence, '"', '""') || '"' ELSE valence END,
    CASE WHEN tempo IS NULL THEN '' WHEN regexp_matches(tempo, '[,"\r\n]') THEN '"' || replace(tempo, '"', '""') || '"' ELSE tempo END,
    CASE WHEN duration_ms IS NULL THEN '' WHEN regexp_matches(duration_ms, '[,"\r\n]') THEN '"' || replace(duration_ms, '"', '""') || '"' ELSE duration_ms END,
    CASE WHEN time_signature IS NULL THEN '' WHEN regexp_matches(time_signature, '[,"\r\n]') THEN '"' || replace(time_signature, '"', '""') || '"' ELSE time_signature END), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS value
FROM track_rows
