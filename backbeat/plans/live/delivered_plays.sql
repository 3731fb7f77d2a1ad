-- Each play with the watermark at the start of its hourly delivery.
-- uses: live_plays
SELECT *, max(event_timestamp) OVER (
    ORDER BY epoch_us(date_trunc('hour', appended_at)) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) - INTERVAL 30 SECOND AS watermark
FROM live_plays
