"""Production monitoring: drift, fraud rate, shadow models, latency and alerts."""
