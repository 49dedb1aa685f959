"""DataFrame-to-DataFrame transforms: flows, calendar dating, checks and analytics."""
