-- uses: play_labels as probes
-- uses: point_in_time
SELECT * EXCLUDE (probe_time) FROM point_in_time
