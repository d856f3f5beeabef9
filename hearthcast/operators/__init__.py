"""DataFrame-to-DataFrame operators, each keyed by ``site_id``."""
