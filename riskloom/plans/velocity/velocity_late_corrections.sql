-- uses: velocity_backfill, velocity_stream
SELECT record_id, hindsight.card_id, hindsight.event_time,
       hindsight.tx_count_24h - streamed.tx_count_24h AS missed_rows,
       hindsight.* EXCLUDE (record_id, card_id, event_time)
FROM velocity_backfill AS hindsight
JOIN velocity_stream AS streamed USING (record_id)
WHERE missed_rows <> 0
