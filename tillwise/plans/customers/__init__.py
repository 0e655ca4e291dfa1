"""Customer reports: activity, cohorts and value."""
