-- uses: traces
SELECT log_id, (row_number() OVER (PARTITION BY log_id ORDER BY kernel.ms DESC, place))::INT AS node_rank,
       kernel.name AS node_name, round(kernel.ms, 3) AS kernel_ms
FROM (SELECT log_id, unnest(kernels) AS kernel, generate_subscripts(kernels, 1) AS place FROM traces)
QUALIFY node_rank <= 5
