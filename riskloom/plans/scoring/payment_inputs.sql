-- uses: payment_features
SELECT record_id AS row_id, list_value(*COLUMNS(* EXCLUDE record_id))::FLOAT[] AS features FROM payment_features
