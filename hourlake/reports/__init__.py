"""Read-only business reports. Each accepts the raw log or rows read from the lake."""
