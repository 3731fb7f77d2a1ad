-- uses: score_requests_job
SELECT request_id, user_id, track_id, request_ts_epoch, p_skip FROM score_requests_job
