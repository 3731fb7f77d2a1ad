-- uses: live_labels as probes
-- uses: point_in_time
SELECT * EXCLUDE (user_id, track_id, probe_time) FROM point_in_time
