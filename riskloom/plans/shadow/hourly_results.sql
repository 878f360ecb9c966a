-- uses: first_results, event_labels
SELECT {'version': shadow_model_version, 'hour_start': time_bucket(INTERVAL 1 HOUR, published_at)} AS subject,
       shadow_score AS score, actual_label
FROM first_results
LEFT JOIN event_labels USING (event_id)
