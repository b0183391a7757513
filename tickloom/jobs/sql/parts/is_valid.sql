coalesce(event_id IS NOT NULL AND symbol IS NOT NULL AND event_time IS NOT NULL AND price > 0 AND volume > 0, false)
