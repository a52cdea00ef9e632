"""Entity resolution for providers, claims and bills that appear under different keys."""
