SELECT myuuid, event_time, arrived_at, coffee, total_amount, window_end,
       newest_before - INTERVAL 5 SECOND AS watermark_time
FROM (${web_arrivals})
WHERE window_end <= watermark_time
