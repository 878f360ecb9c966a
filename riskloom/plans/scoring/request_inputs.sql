-- uses: request_feature_vectors
SELECT request_id AS row_id, features FROM request_feature_vectors
