"""The catalog of deployed jobs: listings, specs, deployments and the name-to-id mappings they export."""
