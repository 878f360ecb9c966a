-- uses: decisions, event_labels
SELECT * FROM decisions JOIN event_labels USING (event_id)
