-- uses: traces
SELECT log_id,
       round([item.ms FOR item IN trace_events IF item.name = 'model_run'][-1], 3) AS trace_run_ms,
       round([item.ms FOR item IN trace_events IF item.name = 'SequentialExecutor::Execute'][-1], 3) AS executor_ms,
       round(list_sum([item.ms FOR item IN kernels]), 3) AS kernel_ms,
       len(kernels) AS node_count
FROM traces
