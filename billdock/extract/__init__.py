"""Parse raw fixed-width records into validated, typed bill lines and headers."""
