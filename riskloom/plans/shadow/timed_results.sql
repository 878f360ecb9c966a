SELECT *, timezone('UTC', make_timestamp(round(epoch_seconds * 1e6)::BIGINT)) AS published_at FROM shadow_results
