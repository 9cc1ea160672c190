"""Station graph analytics: sites, centrality, fastest paths, service zones and rebalancing."""
