-- The served records with the time of the request.
SELECT *, make_timestamp(request_ts_epoch * 1000000) AS probe_time FROM served_features
