import json
import math
import random
from pathlib import Path
from riskloom.monitoring.traces import slowest_kernels, summarize_traces
from riskloom.sources.tables import REQUEST_LOG
from tests.builders import at, make_request_log_entry


def test_trace_parsing_tolerates_irregular_events_and_skips_malformed_traces(work):
    events = [
        {"name": "model_run", "dur": 9},
        {"name": "model_run"},
        {"name": 7, "dur": 5},
        {"name": "A_KERNEL_TIME"},
    ]
    events += [
        {"name": f"{node}_kernel_time", "dur": dur}
        for node, dur in zip("zabcde", [4, 4, "9", 1500, 2, 1])
    ]
    # Synthetic traces, intentionally malformed for this test.
    malformed_traces = [
        "[{}, 1]",
        "[{}, null]",
        "[[]]",
        '{"name": "model_run"}',
        "[{}",
        "[{}] x",
        '"[]"',
        "null",
        "",
    ]
    traces = [json.dumps(events), "[]", *malformed_traces]
    log_df = work.frame(
        REQUEST_LOG,
        [
            make_request_log_entry(i, at(), profile_trace=trace)
            for i, trace in enumerate(traces)
        ]
        * 2,
    )
    assert sorted(summarize_traces(log_df).collect()) == [
        (0, 0, None, 1.511, 6),
        (1, None, None, None, 0),
    ]
    assert [
        row.node_name[0] for row in sorted(slowest_kernels(log_df).collect())
    ] == list("czade")
