"""Rating models: fitting, tuning, scoring, persistence and recommendation."""
