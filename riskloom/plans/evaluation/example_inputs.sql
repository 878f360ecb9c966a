SELECT example_id AS row_id, list_value(*COLUMNS(* EXCLUDE (example_id, is_fraud)))::FLOAT[] AS features
FROM training_rows
