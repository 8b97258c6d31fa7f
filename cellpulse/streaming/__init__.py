"""Streaming jobs. Each function returns a `StreamJob`; call its `run`, `catch_up` or `finish`."""
