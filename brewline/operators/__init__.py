"""DataFrame operators: curation, cube, quality, history, metrics, topic, snapshots, matching."""
