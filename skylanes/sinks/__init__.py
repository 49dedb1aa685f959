"""Writers: stored aggregate parts, weekly edge lists and the published-edge store."""
