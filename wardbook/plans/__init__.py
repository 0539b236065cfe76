"""Multi-step jobs that publish tables and can be rerun after an interruption."""
