"""Approximate reports using sketches: fixed-size summaries that trade bounded error for much less computation."""
