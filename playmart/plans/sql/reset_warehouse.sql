SELECT *, 0::BIGINT AS rows_after
FROM (
    VALUES
        (
            'staging_events',
            'artist,auth,first_name,gender,item_in_session,last_name,length,level,location,'
                || 'method,page,registration,session_id,song,status,ts,user_agent,user_id',
            (SELECT count(*) FROM activity_log)
        ),
        (
            'staging_songs',
            'num_songs,artist_id,artist_latitude,artist_longitude,artist_location,artist_name,'
                || 'song_id,title,duration,year',
            (SELECT count(*) FROM song_catalog)
        ),
        (
            'songplays',
            'songplay_id,start_time,user_id,level,song_id,artist_id,session_id,location,user_agent',
            NULL
        ),
        ('users', 'user_id,first_name,last_name,gender,level', NULL),
        ('songs', 'song_id,title,artist_id,year,duration', NULL),
        ('artists', 'artist_id,name,location,latitude,longitude', NULL),
        ('time', 'start_time,hour,day,week,month,year,weekday', NULL)
) AS found (table_name, column_names, rows_before)
