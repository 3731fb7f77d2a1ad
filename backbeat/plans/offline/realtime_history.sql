SELECT * REPLACE (make_timestamp(epoch_us(event_timestamp)) AS event_timestamp)
FROM offline_track_realtime
