"""Reports on hospital stays, implemented as DataFrame transformations."""
