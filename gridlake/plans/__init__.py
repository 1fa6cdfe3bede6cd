"""Multi-step jobs: the medallion refresh, the dashboard refresh and the corrections merge."""
