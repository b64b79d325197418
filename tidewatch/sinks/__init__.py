"""Output sinks. File writes are idempotent, so retrying after a failure adds no duplicates."""
