"""Table-level operators over the request log and the service's state."""
