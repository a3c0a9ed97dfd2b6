"""Building blocks shared by the jobs: rollups, period comparison, top-k and line validation."""
