"""Load a workflow orchestrator's definitions and run history into tables, and analyse them."""

__version__ = "0.1.0"
