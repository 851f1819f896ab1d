"""DataFrame -> DataFrame operators of the route-market engine."""
