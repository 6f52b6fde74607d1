SELECT min(frame_id) AS first_frame_id, count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received
FROM feed_frames GROUP BY frame HAVING count(*) >= 2
