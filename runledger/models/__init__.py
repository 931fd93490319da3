"""Models trained on run history: predictions, capacity estimates, monitoring tiers, root causes."""
