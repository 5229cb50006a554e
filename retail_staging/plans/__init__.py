"""Jobs of the staging layer: loads, runs, monitoring, checks, snapshots, generation."""
