"""Jobs that ingest the four feeds into the keyed tables. All of them can be safely interrupted and restarted."""
